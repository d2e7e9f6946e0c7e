"""The landing zone: raw API responses and exports, stored as Parquet before any casting or merging.

Each landed table is a file or directory named ``<table>.parquet``. Its first column is a sequence number that
increases with arrival order. Landed tables are append-only: a directory gains new files, and a single file
is replaced by one with additional rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headrace.session import configure_session
from headrace.storage.folders import Location
from headrace.storage.scratch import estimate_input_bytes

_MIN_PARTITION_BYTES = 128 << 10
_FULL_SPLIT_BYTES = 128 << 20


@dataclass(frozen=True)
class LandedTable:
    name: str
    schema: str
    is_unparsed: bool = False
    """Whether rows contain raw responses, which are far more expensive to parse than to shuffle."""
    may_repeat: bool = False
    """Whether a row may be redelivered with the same sequence number."""

    @property
    def number(self) -> str:
        """The name of the sequence number column."""
        return self.schema.split()[0]

    def location(self, spark: SparkSession, landing_dir: str) -> Location:
        return Location(spark, str(landing_dir)) / f"{self.name}.parquet"

    def read(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Read the table, repartitioning it for parsing if needed."""
        df = self.scan(spark, landing_dir)
        return repartition_for_parsing(df, self.number) if self.is_unparsed else df

    def scan(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        return (
            configure_session(spark)
            .read.schema(self.schema)
            .parquet(self.location(spark, landing_dir).path)
        )


def repartition_for_parsing(
    df: DataFrame, *keys: str, stored_bytes: int | None = None
) -> DataFrame:
    """Repartition before parsing if the input files are too small to give each core a split.

    JSON compresses so well that a single row group can take minutes to parse. Large inputs are not shuffled.
    """
    stored_bytes = estimate_input_bytes(df) if stored_bytes is None else stored_bytes
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, stored_bytes // _MIN_PARTITION_BYTES)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and stored_bytes < cores * _FULL_SPLIT_BYTES
        else df
    )


API_PAGES = LandedTable(
    "api_pages",
    "page_no bigint, fetched_at timestamp, feed string, scope_id string, http_status int, body string",
    is_unparsed=True,
)
API_EXCHANGES = LandedTable(
    "api_exchanges",
    """exchange_no bigint, fetched_at timestamp, feed string, scope_id string, sync_no int, paging string,
    request string, page_size int, http_status int, headers array<struct<name: string, value: string>>, body string""",
    is_unparsed=True,
)
API_RECORDS = LandedTable(
    "api_records",
    "record_no bigint, fetched_at timestamp, feed string, scope_id string, payload string",
    is_unparsed=True,
)
EXPORT_FILES = LandedTable(
    "export_files",
    "file_no bigint, fetched_at timestamp, feed string, scope_id string, file_path string, content binary",
)
CLINICAL_BUNDLES = LandedTable(
    "clinical_bundles",
    "bundle_no bigint, fetched_at timestamp, resource_type string, since timestamp, body string",
    is_unparsed=True,
)
FIELD_DESCRIPTORS = LandedTable(
    "field_descriptors",
    """descriptor_no bigint, source_name string, table_name string, field_name string, field_type string,
    required boolean, key_position int""",
)
CRM_CHANGES = LandedTable(
    "crm_changes",
    """change_no bigint, fetched_at timestamp, object_type string, record_id string, created_at timestamp,
    updated_at timestamp, archived boolean, archived_at timestamp, properties string, associations string""",
    may_repeat=True,
)
DIRECTORY_SNAPSHOTS = LandedTable(
    "directory_snapshots",
    """row_no bigint, fetched_at timestamp, snapshot_no int, entity string, entity_id string, team_id string,
    display_name string, email string, member_roles array<string>, visibility string, created_at timestamp""",
)
CHAT_MESSAGES = LandedTable(
    "chat_messages",
    """delivery_no bigint, fetched_at timestamp, team_id string, channel_id string, message_id string,
    parent_message_id string, created_at timestamp, modified_at timestamp, removed boolean,
    importance string, subject string, sender struct<user_id: string, display_name: string>,
    body struct<content_type: string, content: string>,
    reactions array<struct<reaction_type: string, user_id: string>>""",
    may_repeat=True,
)
CATALOG_PACKAGES = LandedTable(
    "catalog_packages",
    """fetch_no bigint, fetched_at timestamp, package_id string, name string, title string, notes string,
    state string, metadata_created timestamp, metadata_modified timestamp,
    organization struct<id: string, name: string, title: string, description: string, state: string>,
    resources array<struct<
        id: string, package_id: string, name: string, format: string, url: string, size: bigint>>,
    tags array<struct<id: string, name: string>>,
    package_groups array<struct<id: string, name: string, title: string>>,
    extras array<struct<key: string, value: string>>""",
    may_repeat=True,
)
SENSOR_READINGS = LandedTable(
    "sensor_readings",
    """reading_no bigint, fetched_at timestamp, tag_webid string, sample_time timestamp, raw_value string,
    good boolean, questionable boolean, substituted boolean, annotated boolean, units string""",
    may_repeat=True,
)
PLANT_OBJECTS = LandedTable(
    "plant_objects",
    """object_no bigint, fetched_at timestamp, kind string, webid string, parent_webid string, name string,
    description string, template_name string, units string, start_time timestamp, end_time timestamp,
    referenced_webids array<string>, attributes string, links array<struct<rel: string, href: string>>""",
)
WEB_EVENTS = LandedTable(
    "web_events",
    """event_no bigint, fetched_at timestamp, property_id string, visitor_id bigint, event_time timestamp,
    event_name string, is_key_event boolean, page_path string, page_title string, traffic_source string,
    traffic_medium string, channel_group string, country string, user_language string,
    device_category string, browser string, operating_system string, audiences array<string>,
    item_list array<struct<
        item_id: string, item_name: string, promotion_name: string, quantity: bigint, price: double>>,
    revenue double, ad_cost double""",
    may_repeat=True,
)

LANDED_TABLES = {
    table.name: table
    for table in (
        API_PAGES,
        API_EXCHANGES,
        API_RECORDS,
        EXPORT_FILES,
        CLINICAL_BUNDLES,
        FIELD_DESCRIPTORS,
        CRM_CHANGES,
        DIRECTORY_SNAPSHOTS,
        CHAT_MESSAGES,
        CATALOG_PACKAGES,
        SENSOR_READINGS,
        PLANT_OBJECTS,
        WEB_EVENTS,
    )
}
