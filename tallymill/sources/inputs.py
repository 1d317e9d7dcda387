"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import schemas
from tallymill.sources.files import Location


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def _table(name: str) -> cached_property[DataFrame]:
    return cached_property(lambda inputs: inputs.read(name))


class Inputs:
    """Input tables in a folder, with one Parquet file or dataset per table: `<table>.parquet`.

    Keyword arguments override table paths: `Inputs(spark, folder, transfers=ledger_path)`.
    Partition a large ledger by `date` so that jobs benefit from partition pruning.
    """

    transfers = _table("transfers")
    transfer_feed = _table("transfer_feed")
    developer_wallets = _table("developer_wallets")
    opening_holdings = _table("opening_holdings")
    payout_history = _table("payout_history")
    legacy_payouts = _table("legacy_payouts")
    app_contacts = _table("app_contacts")
    payout_deductions = _table("payout_deductions")
    wallet_reviews = _table("wallet_reviews")
    wallet_addresses = _table("wallet_addresses")
    track_proportions = _table("track_proportions")
    carryover_additions = _table("carryover_additions")

    def __init__(self, spark: SparkSession, folder: str, **path_overrides: str) -> None:
        unknown_tables = sorted(set(path_overrides) - set(schemas.INPUT_SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._paths = {
            name: f"{folder}/{name}.parquet" for name in schemas.INPUT_SCHEMAS
        } | path_overrides

    def with_transfers(self, transfers_df: DataFrame) -> Inputs:
        """Return a copy with `transfers` replaced, for example by a cleaned or filtered ledger."""
        new_inputs = copy(self)
        new_inputs.transfers = transfers_df
        return new_inputs

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents with its declared schema."""
        schema = schemas.INPUT_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self._paths[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        path = self._paths[name]
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(self.spark, path).is_file():
            # The file source requires a folder or a glob, so match the single file with a glob.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder or '.'}/{{{file_name}}}"
        return reader.parquet(path)

    def require(self, *names: str) -> None:
        """Raise `FileNotFoundError` if any of the named tables doesn't exist."""
        paths = [self._paths[name] for name in names]
        if missing_paths := [
            path for path in paths if not Location(self.spark, path).exists()
        ]:
            raise FileNotFoundError(f"missing input tables: {', '.join(missing_paths)}")

    def check(self, *names: str) -> None:
        """Validate column names and types. Parquet would silently read missing columns as null."""
        self.require(*names)
        errors = []
        for name in names:
            actual_types = dict(self.spark.read.parquet(self._paths[name]).dtypes)
            for field in schemas.INPUT_SCHEMAS[name]:
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                # Timestamps stored without a time zone are read as UTC.
                if actual.removesuffix("_ntz") != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SchemaMismatchError("; ".join(errors))
