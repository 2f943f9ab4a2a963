"""The ``marketloom`` CLI. Exits with status 1 when a job rejects its input or a check fails."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketloom.cli import named_queries, streams
from marketloom.errors import MarketloomError
from marketloom.session import build_session
