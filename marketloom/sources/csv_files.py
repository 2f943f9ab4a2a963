"""Read and write UTF-8 CSV files with a header row and fields that may contain commas, quotes and line breaks.

A quote opens a quoted field only at the start of a field. Inside it, a doubled quote is an escaped quote, and text
after the closing quote is preserved. Other quotes and all backslashes are literal. Blank lines are skipped.

Spark's built-in parser cannot split a file across tasks in multiline mode. To scale to any file size, this reader
scans the files as text twice: once to find each input split's starting state, and once to parse records into fields.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from marketloom.errors import SchemaMismatchError
from marketloom.functions import literal, alias_expressions
from marketloom.functions.fields import read_text
from marketloom.operators.reports import union_all
from marketloom.session import configured, in_parallel
from marketloom.sources.scratch import materialize

# Column holding the raw text of any record with more fields than the header.
OVERFLOW_COLUMN = "overfull_record"

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = literal(rf'\A(?:{_FIELD},)*+"{_QUOTED}\z')
_QUOTED_PARTS = literal(rf'(?s)\A"({_QUOTED})"(.*)')
_SPLIT_KEY = ["file", "block"]
_MIN_SPLITS = "spark.sql.files.minPartitionNum"


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    position: str = "line_no",
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files as string columns named by the header. Empty fields and tokens such as ``N/A`` become null.

    The ``position`` column numbers records from 1 across files in path order. All files must have the same single-line
    header and line ending. Short records are padded with nulls. A record with too many fields fails the read unless a
    ``quarantine`` path is set, in which case its position and text are written there and it is flagged ``quarantined``.
    """
    [df] = read_csv_tables(
        spark, {"records": paths}, position, keep_overfull=bool(quarantine)
    ).values()
    headers = df.columns[1 : -1 if quarantine else None]
    fields = [f"field_{index}" for index in range(len(headers))]
    if not quarantine:
        return (
            df.toDF("place", *fields)
            .selectExpr("place", *map(read_text, fields))
            .toDF(position, *headers)
        )
    df = df.toDF("place", *fields, OVERFLOW_COLUMN)
    overflow_df = (
        df.filter(f"{OVERFLOW_COLUMN} IS NOT NULL")
        .select("place", OVERFLOW_COLUMN)
        .toDF(position, "record")
    )
    overflow_df.write.parquet(quarantine, "overwrite")
    flagged_df = df.selectExpr(
        "place", *map(read_text, fields), f"{OVERFLOW_COLUMN} IS NOT NULL"
    )
    return flagged_df.toDF(position, *headers, "quarantined")


def read_csv_tables(
    spark: SparkSession,
    paths: Mapping[str, str | Sequence[str]],
    position: str = "line_no",
    keep_overfull: bool = False,
    workspace: str | None = None,
) -> dict[str, DataFrame]:
    """Like ``read_csv``, but parse multiple tables concurrently and materialize each one in ``workspace``.

    Only empty fields become null. ``keep_overfull`` stores the text of records with extra fields in ``OVERFLOW_COLUMN``.
    """
    lines_by_table = in_parallel(spark, lambda name: _lines(spark, paths[name]), paths)
    all_lines_df = union_all(
        df.selectExpr("*", f"{literal(name)} AS name")
        for name, df in lines_by_table.items()
    )

    def parse_table(name: str) -> DataFrame:
        if name not in layouts:
            raise SchemaMismatchError(f"No CSV header in {paths[name]}")
        states_df = splits_df.filter(f"name = {literal(name)}").select(
            *_SPLIT_KEY, "first_row", "entry", "earlier_files"
        )
        records_df = _assemble_records(
            lines_by_table[name].join(states_df, _SPLIT_KEY), layouts[name].uneven
        )
        parsed_df, headers = _split_fields(records_df, layouts[name], keep_overfull)
        return materialize(parsed_df, "csv", workspace).toDF(position, *headers)

    # Both scans must use identical input splits, even if executors are added or removed between them.
    with configured(
        spark,
        {
            _MIN_SPLITS: spark.conf.get(
                _MIN_SPLITS, str(spark.sparkContext.defaultParallelism)
            )
        },
    ):
        splits_df = materialize(
            _resolve_split_states(_summarise_splits(all_lines_df)),
            "csv-splits",
            workspace,
        )
        layouts_df = splits_df.groupBy("name").agg(
            *alias_expressions(text="min_by(header, file)", uneven="bool_or(uneven)")
        )
        layouts = {
            row.name: row
            for row in layouts_df.selectExpr(
                "*", f"{_field_array_expr('text')} AS headers"
            ).collect()
        }
        return in_parallel(spark, parse_table, paths)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through ``read_csv``, preserving row order."""
    df.write.csv(path, header=True, lineSep="\n", **_DIALECT)


def _lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each line with its position and quote-state flags.

    ``opens`` and ``stays_open`` mean the line ends inside quotes if it starts outside or inside them, respectively.
    """
    lines_df = spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        # The low 33 bits are the row index within the partition, so they are stable across scans of the same splits.
        f"monotonically_increasing_id() % {2**33} AS row",
        "value",
        r"value IN ('', '\r') AS blank",
        f"""contains(value, '"') AND value RLIKE {_ENDS_INSIDE_QUOTES} AS opens""",
        f"""NOT contains(value, '"') OR '"' || value RLIKE {_ENDS_INSIDE_QUOTES} AS stays_open""",
    )


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Count the records starting in each split and compute its final quote state, for both possible starting states.

    Only lines that are blank or can change the state are collected. Any other line is one record unless inside quotes.
    """

    def build_end_state_expr(starts_in_quotes: str) -> str:
        return f"""aggregate(
            marks, struct({starts_in_quotes} AS open, first_row AS next_row, 0L AS records),
            (state, mark) -> struct(IF(state.open, mark.stays_open, mark.opens), mark.row + 1,
                                    state.records + IF(state.open, 0, mark.row - state.next_row + int(NOT mark.blank))),
            state -> struct(state.open, state.records + IF(state.open, 0, last_row + 1 - state.next_row) AS records))"""

    marker_expr = "IF(blank OR opens OR NOT stays_open, struct(row, blank, opens, stays_open), NULL)"
    return (
        lines_df.groupBy("name", *_SPLIT_KEY)
        .agg(
            *alias_expressions(
                first_row="min(row)",
                last_row="max(row)",
                first_line="min_by(value, row) FILTER (WHERE NOT blank)",
                uneven="bool_or(blank OR opens)",
                marks=f"sort_array(collect_list({marker_expr}))",
            )
        )
        .selectExpr(
            "* EXCEPT (marks)",
            f"{build_end_state_expr('false')} AS if_closed",
            f"{build_end_state_expr('true')} AS if_open",
        )
    )


def _resolve_split_states(summaries_df: DataFrame) -> DataFrame:
    """Compute each split's starting state (``entry``) and the record count of preceding files (``earlier_files``)."""
    last_state = "element_at(entries, -1)"
    transition = f"IF({last_state}.open, part.if_open, part.if_closed)"
    record_count = f"({last_state}.records - 1)"
    states_expr = f"""aggregate(parts, array(struct(false AS open, 0L AS records)), (entries, part) -> array_append(
                      entries, struct({transition}.open AS open, {last_state}.records + {transition}.records AS records)))"""
    split_struct = "struct(part.block AS block, part.first_row AS first_row, entries[place] AS entry)"
    return (
        summaries_df.groupBy("name", "file")
        .agg(
            *alias_expressions(
                header="min_by(first_line, block) FILTER (WHERE first_line IS NOT NULL)",
                uneven="bool_or(uneven)",
                parts="sort_array(collect_list(struct(block, first_row, if_closed, if_open)))",
            )
        )
        .filter("header IS NOT NULL")
        .selectExpr("*", f"{states_expr} AS entries")
        .filter(
            f"IF({last_state}.open, raise_error('A quoted field is never closed in ' || file), true)"
        )
        .selectExpr(
            "*",
            f"sum({record_count}) OVER (PARTITION BY name ORDER BY file) - {record_count} AS earlier_files",
        )
        .selectExpr(
            "* EXCEPT (parts, entries)",
            f"inline(transform(parts, (part, place) -> {split_struct}))",
        )
    )


def _assemble_records(lines_df: DataFrame, has_blank_or_multiline: bool) -> DataFrame:
    """Assemble lines into records, returning each record's ``text`` and per-file ``number`` (0 for the header).

    No shuffle is needed if every line is a record. Otherwise each split's lines are sorted once, and only the lines
    of multiline records are then grouped and concatenated.
    """
    if not has_blank_or_multiline:
        return lines_df.selectExpr(
            "file",
            "earlier_files",
            "entry.records + row - first_row AS number",
            "value AS text",
        )
    window = "OVER (PARTITION BY file, block ORDER BY row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Each line sets, toggles or preserves the quote state, so take the last value set and apply any later toggles.
    last_set_state = f"coalesce(last(IF(opens = stays_open, opens <> flipped, NULL), true) {window}, entry.open)"
    starts_record = "int(NOT inside AND NOT blank)"
    numbered_df = (
        lines_df.selectExpr(
            "*", f"count_if(opens AND NOT stays_open) {window} % 2 = 1 AS flipped"
        )
        .selectExpr("*", f"{last_set_state} <> flipped AS inside")
        .selectExpr(
            "*",
            f"entry.records + coalesce(sum({starts_record}) {window}, 0) + {starts_record} - 1 AS number",
        )
    )
    single_line_df = numbered_df.filter("NOT (inside OR opens OR blank)")
    return (
        numbered_df.filter("inside OR opens")
        .groupBy("file", "earlier_files", "number")
        .agg(
            *alias_expressions(
                text=r"array_join(sort_array(collect_list(struct(block, row, value))).value, '\n')"
            )
        )
        .unionByName(
            single_line_df.selectExpr(
                "file", "earlier_files", "number", "value AS text"
            )
        )
    )


def _split_fields(
    records_df: DataFrame, layout: Row, keep_overfull: bool
) -> tuple[DataFrame, list[str]]:
    """Parse non-header records into position and field columns. Returns the DataFrame and the field names."""
    headers, text_expr = list(layout.headers), "text"
    if layout.text.endswith("\r"):
        headers[-1], text_expr = (
            headers[-1][:-1],
            r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)",
        )
    has_overflow = f"size(fields) > {len(headers)}"
    matches_header = f"fields = array({', '.join(map(literal, headers))})"
    parsed_df = (
        records_df.selectExpr("* EXCEPT (text)", f"{text_expr} AS text")
        # Exploding a single-element array blocks predicate pushdown, which would parse each record repeatedly.
        .selectExpr(
            "*", f"explode(array({_field_array_expr('text')})) AS fields"
        ).filter(
            f"""CASE WHEN number = 0 THEN IF({matches_header}, false, raise_error('CSV header does not conform in ' || file))
                     WHEN {has_overflow} AND NOT {keep_overfull}
                         THEN raise_error(format_string('Record %d has too many fields in %s', number, file))
                     ELSE true END"""
        )
    )
    columns = [
        f"nullif(get(fields, {index}), '') AS field_{index}"
        for index in range(len(headers))
    ]
    if keep_overfull:
        columns, headers = [
            *columns,
            f"IF({has_overflow}, text, NULL) AS {OVERFLOW_COLUMN}",
        ], [*headers, OVERFLOW_COLUMN]
    return parsed_df.selectExpr("earlier_files + number AS position", *columns), headers


def _field_array_expr(column: str) -> str:
    quoted_text, suffix = (
        f"regexp_extract(field, {_QUOTED_PARTS}, {group})" for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({quoted_text}, '""', '"') || {suffix}, field)"""
    fields = f"regexp_extract_all(',' || {column}, {literal(f',({_FIELD})')})"
    return f"""IF(contains({column}, '"'), transform({fields}, field -> {unquoted}), split({column}, ','))"""
