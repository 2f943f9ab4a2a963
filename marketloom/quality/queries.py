"""Named queries that run data tests, quality gates and audits on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.quality import audits, data_tests, gates, profiles
from marketloom.sources.dataset import Dataset


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests on the raw files and report the failure count for each test."""
    return data_tests.run_tests(Dataset(spark, data_dir).all_typed())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value that fails a uniqueness test, with its occurrence count."""
    return data_tests.unique_failures(Dataset(spark, data_dir).all_typed())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source record and column that fails a not-null test."""
    return data_tests.not_null_failures(Dataset(spark, data_dir).all_typed())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source record whose foreign key has no matching parent row."""
    return data_tests.relationship_failures(Dataset(spark, data_dir).all_typed())


def enforce_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per table whether null or duplicate primary keys would block a load."""
    return gates.primary_key_gate(Dataset(spark, data_dir).all_typed())


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per foreign key whether orphaned rows would block a load."""
    return gates.foreign_key_gate(Dataset(spark, data_dir).all_typed())


def enforce_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per column whether missing values, length violations or parse failures would block a load."""
    return gates.column_rule_gate(Dataset(spark, data_dir).all_lines())


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per timestamp column how many values lenient parsing coerces to null."""
    return audits.count_coerced_timestamps(Dataset(spark, data_dir).all_lines())


def dropped_review_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviews dropped for having a duplicate ID, and whether they differ from the retained record."""
    return audits.dropped_review_duplicates(
        Dataset(spark, data_dir).typed("order_reviews")
    )


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product categories missing from the lookup table."""
    dataset = Dataset(spark, data_dir)
    return audits.missing_categories(
        dataset.typed("products"), dataset.typed("category_translation")
    )


def order_timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lifecycle timestamps are out of sequence."""
    return audits.order_timeline_anomalies(Dataset(spark, data_dir).keyed("orders"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total differs from the total price and freight of their items."""
    dataset = Dataset(spark, data_dir)
    return audits.payment_reconciliation(
        dataset.keyed("order_items"), dataset.keyed("order_payments")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the order files to detect drift between loads."""
    typed_tables = Dataset(spark, data_dir).all_typed()
    return profiles.column_profile(
        {name: df.drop("line_no") for name, df in typed_tables.items()}
    )
