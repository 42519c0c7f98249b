"""Read-only access to a directory of existing tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledger_sync import schemas
from ledger_sync.entities import Entity
from ledger_sync.sources.files import read_parquet, read_stream


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet file or directory with an explicit schema."""

    spark: SparkSession
    path: str
    schema: schemas.Schema

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.schema, [self.path])

    def read_stream(self) -> DataFrame:
        return read_stream(self.spark, self.schema, self.path)


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: schemas.Schema) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name), schema)

    def accounts(self) -> DataFrame:
        """Read the download settings for each account."""
        return self._read("api_accounts", schemas.ACCOUNTS)

    def recorded_pages(self) -> DataFrame:
        """Read the recorded API response for each page URL."""
        return self._read("api_pages", schemas.PAGE_RESPONSES)

    def raw_log(self) -> DataFrame:
        return self._read("raw_imports", schemas.RAW_LOG)

    def staging(self, entity: Entity) -> DataFrame:
        return self._read(f"{entity.name}_staging", entity.staging_schema)

    def ledger(self, entity: Entity) -> DataFrame:
        return self._read(f"{entity.name}_ledger", entity.ledger_schema)

    def token_responses(self) -> DataFrame:
        """Read the token endpoint responses that have not been logged yet."""
        return self._read("token_responses", schemas.TOKEN_RESPONSES)

    def credentials(self) -> DataFrame:
        """Read the OAuth client credentials for each account."""
        return self._read("api_credentials", schemas.CREDENTIALS)

    def recorded_token_replies(self) -> DataFrame:
        """Read the recorded token endpoint responses for each ``Authorization`` header."""
        return self._read("token_endpoint", schemas.TOKEN_REPLIES)

    def token_log(self) -> DataFrame:
        return self._read("token_log", schemas.TOKEN_LOG)

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.table(name, schema).read()
