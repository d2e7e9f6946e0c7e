"""The entry point for loading tables."""

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import partial

from headrace.plans.load import IngestContext, TableLoader
from headrace.plans.progress import LoadCheckpoint
from headrace.plans.spec import Source, TableConfig, TablePlan
from headrace.session import run_concurrently
from headrace.sinks.warehouse import Warehouse
from headrace.streaming.landed import LandedStreams

Configs = Iterable[TableConfig | Mapping[str, object] | str]

MAX_BATCH_BYTES = 64 << 30


def ingest(
    source: Source,
    tables: Configs,
    landing_dir: str,
    warehouse: Warehouse,
    *,
    micro_batches: int | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    publish: bool = True,
) -> dict[str, LoadCheckpoint]:
    """Load new data from the landing directory into each configured table's destination.

    The whole configuration is validated before anything is written, and the tables are then loaded concurrently.
    Change feeds and appends read the rows after their checkpoint, in batches of up to roughly ``max_batch_bytes`` of
    landed data. With ``micro_batches`` they run as Structured Streaming queries instead, and split even a
    small backlog into about that many batches. Rerunning resumes where the last run finished or was interrupted.

    With ``publish``, each destination is then registered as a same-named Spark catalog view, replacing any existing one.
    """
    configs = [TableConfig.of(entry) for entry in tables]
    plans = [TablePlan.resolve(source, config) for config in configs]
    name_counts = Counter(
        ".".join(config.view_name).lower() if publish else config.destination
        for config in configs
    )
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"More than one table is configured for: {', '.join(duplicates)}"
        )
    streams = None
    if micro_batches is not None:
        streams = LandedStreams(
            landing_dir, warehouse.root / "inbox", micro_batches, max_batch_bytes
        )
    context = IngestContext(
        landing_dir, warehouse, streams, max_batch_bytes, len(plans)
    )

    def load_table(loader: TableLoader, config: TableConfig) -> LoadCheckpoint:
        checkpoint = loader.run()
        if publish:
            warehouse.publish(config.destination, config.view_name)
        return checkpoint

    load_tasks = {
        plan.destination: partial(load_table, TableLoader(plan, context), config)
        for plan, config in zip(plans, configs)
    }
    return dict(
        zip(
            load_tasks,
            run_concurrently(warehouse.spark, load_tasks.values()),
            strict=True,
        )
    )
