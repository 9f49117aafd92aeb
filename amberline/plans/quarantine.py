"""Split postings into valid and quarantined rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from amberline.operators.postings import with_violation_reasons
from amberline.sources.monitored import ACCOUNTS, POSTINGS
from amberline.sources.store import Store
from amberline.sources.tables import Table

SCREENED_POSTINGS = Table(
    "screened_postings", {**POSTINGS.types, "reasons": "string", "verdict": "string"}
)


def screen_postings(store: Store) -> DataFrame:
    """Write every posting with all its columns, partitioned by `verdict` ('valid' or 'quarantined').

    Both partitions are written in one pass and published atomically. Return the stored table.
    """
    with store.change() as draft:
        validated = with_violation_reasons(draft.read(POSTINGS), draft.read(ACCOUNTS))
        verdict = when(isnull("reasons"), "valid").otherwise("quarantined")
        classified = validated.withColumn("verdict", verdict)
        return draft.replace(SCREENED_POSTINGS, classified, by="verdict")
