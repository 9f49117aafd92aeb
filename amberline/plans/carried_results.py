"""Cache each Variance rule's most recent results across runs so baselines avoid a history scan.

The cache is versioned by the files the result history had when the cache was last complete. Jobs
that only append, move or flag results update that version. Any other change, such as a replay,
causes a version mismatch and the next run rebuilds the cache, so no job can leave it stale.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from amberline.operators import baselines, catalog
from amberline.operators.history import join_results_with_rules
from amberline.session import run_concurrently
from amberline.sources.schemas import CARRIED_RESULTS, CARRIED_RULES, RULE_RESULTS
from amberline.sources.scratch import materialize, materialize_counting
from amberline.sources.store import Draft, Snapshot


def recent_results(state: Snapshot, rules: DataFrame) -> DataFrame:
    """Return `baselines.get_recent_results` for validated `rules`, using the cache if possible."""
    return baselines.get_recent_results(rules, read_baseline_history(state, rules))


def read_baseline_history(state: Snapshot, rules: DataFrame) -> DataFrame:
    """Return at least the latest `process_days` results of each Variance rule in validated `rules`.

    The history and its archive are read only for rules that the cache does not fully cover:
    new rules, and rules whose `process_days` was increased.
    """
    if not state.has(CARRIED_RULES):
        return _read_all_results(state)
    windows = baselines.get_window_sizes(rules).join(
        _read_valid_cached_rules(state), "rule_id", "left"
    )
    covers_window = col("process_days") <= zeroifnull("depth")
    flagged_rules, is_cached = windows.select(
        "rule_id", covers_window.alias("is_carried")
    ), col("is_carried")
    # Materialize so the size is known. If the rules can be broadcast, the history skew check is skipped.
    flagged_rules, n_uncached = materialize_counting(
        flagged_rules, "carried-windows", ~is_cached
    )
    cached_results = state.read(CARRIED_RESULTS)
    if not n_uncached:
        return cached_results
    cached_ids, uncached_ids = (
        flagged_rules.filter(c).select("rule_id") for c in (is_cached, ~is_cached)
    )
    return join_results_with_rules(cached_ids, cached_results).union(
        join_results_with_rules(uncached_ids, _read_all_results(state))
    )


def refresh(draft: Draft, rules: DataFrame) -> DataFrame:
    """Overwrite the cache with exactly the results the catalog `rules` needs, and return them.

    Rules that are inactive or not due are cached too, so they need no history scan when they run.
    Every step needs the Variance rules, so they are validated once and materialized.
    """
    variance_rules = catalog.validate(rules).filter(
        col("check_kind") == catalog.VARIANCE
    )
    settings = variance_rules.select(
        "rule_id", "process_days", "check_kind", "error_code"
    )
    validated = materialize(settings, "variance-rules")
    recent = recent_results(draft, validated)
    depths = baselines.get_window_sizes(validated).withColumnRenamed(
        "process_days", "depth"
    )
    writes = [
        partial(draft.replace, CARRIED_RESULTS, recent),
        partial(_write_cache_metadata, draft, depths),
    ]
    return run_concurrently(draft.spark, writes)[0]


def extend(draft: Draft, append: Callable[[], DataFrame]) -> DataFrame:
    """Call `append` to add results to the history, and add the rows it returns to the cache."""
    if not draft.has(CARRIED_RULES):
        return append()
    depths = _read_valid_cached_rules(draft)
    new_results = append()
    results_to_cache = join_results_with_rules(depths.select("rule_id"), new_results)
    writes = [
        partial(draft.append, CARRIED_RESULTS, results_to_cache),
        partial(_write_cache_metadata, draft, depths),
    ]
    run_concurrently(draft.spark, writes)
    return new_results


@contextmanager
def unaffected(draft: Draft) -> Iterator[None]:
    """Keep the cache valid across a block that moves or flags results without adding or deleting any."""
    depths = _read_valid_cached_rules(draft) if draft.has(CARRIED_RULES) else None
    folders_before = draft.folders(RULE_RESULTS)
    yield
    if depths is not None and draft.folders(RULE_RESULTS) != folders_before:
        _write_cache_metadata(draft, depths)


def _read_all_results(state: Snapshot) -> DataFrame:
    return CARRIED_RESULTS.conform(state.with_archive(RULE_RESULTS))


def _read_valid_cached_rules(state: Snapshot) -> DataFrame:
    return state.read(CARRIED_RULES).filter(
        col("history_version") == _history_version(state)
    )


def _write_cache_metadata(draft: Draft, depths: DataFrame) -> None:
    version = lit(_history_version(draft))
    draft.replace(CARRIED_RULES, depths.withColumn("history_version", version))


def _history_version(state: Snapshot) -> str:
    """Hash the history's file paths, which identify its contents because files are immutable."""
    return sha256(
        "\n".join(sorted(state.read(RULE_RESULTS).inputFiles())).encode()
    ).hexdigest()
