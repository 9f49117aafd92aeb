"""Exact deduplication in two passes, with a Bloom filter. Built-in functions only.

The first pass adds the hash of every text to a counting Bloom filter. Counters that reach two
become the bits of a plain filter of the hashes that may be repeated. In the second pass only the
rows that this filter holds are shuffled and compared by SHA-256. All others are certainly unique,
and stay in the task that read them.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    struct,
    xxhash64,
)

from amberline.llm.columns import restore_columns, stash_columns, sanitize_text
from amberline.operators.relational import lookup
from amberline.sources.scratch import materialize

_IGNORED_CHARACTERS = " \t\n\v\f\r"

# All counters of a hash lie in one 64-bit word, one in each lane, so a probe is a single lookup.
# At this load about one unique row in 500 is taken for a repeat.
_LANES, _LANE_BITS = 3, 21
_ROWS_PER_WORD = 2
_MAX_FILTER_WORDS = 1 << 22

_OUTPUT_COLUMNS = ("text_sha256", "group_size", "keep_id", "kept")


def mark_duplicates(
    docs: DataFrame, *, max_filter_words: int = _MAX_FILTER_WORDS
) -> DataFrame:
    """Add `text_sha256`, `group_size`, `keep_id` and `kept`.

    Texts are equal if they are without their ASCII white space, so null, empty and blank texts form
    one group. Exactly one row of a group is kept, even of identical rows: the one with the most
    code points, then the smallest `doc_id`, where null is the largest. Its id is `keep_id`. Texts
    are compared whole. Every row is returned with its other columns; any that has an added name is
    replaced.

    The filter is folded into at most `max_filter_words` words before it is broadcast. From about
    ten repeated texts per word on, more and more unique rows are shuffled too; results stay exact.
    """
    marked = _flag_duplicates(
        stash_columns(docs, **_digest_columns()), docs.count(), max_filter_words
    )
    return restore_columns(marked, docs, *_OUTPUT_COLUMNS)


def list_duplicates(
    docs: DataFrame, *, max_filter_words: int = _MAX_FILTER_WORDS
) -> DataFrame:
    """Each row's `doc_id` with what `mark_duplicates` adds to it, and no other column.

    As no text has to be handed on, each is read and hashed only once. Both passes then go over the
    stored digests. Nulls, ties and repeated rows are treated as there, and no rows give none.
    """
    digests = docs.select(
        *(value.alias(name) for name, value in _digest_columns().items())
    )
    digests = materialize(digests, "digests")
    return _flag_duplicates(digests, digests.count(), max_filter_words).select(
        "doc_id", *_OUTPUT_COLUMNS
    )


def drop_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """The rows of `docs` that `mark_duplicates` keeps, with their own columns."""
    rows = stash_columns(docs, doc_id=col("doc_id"), text=col("text"))
    return restore_columns(mark_duplicates(rows, **options).filter("kept"), docs)


def _digest_columns() -> dict[str, Column]:
    compact = reduce(
        lambda text, c: replace(text, lit(c)), _IGNORED_CHARACTERS, sanitize_text()
    )
    return {
        "doc_id": col("doc_id"),
        "length": length(sanitize_text()),
        "text_sha256": sha2(compact, 256),
    }


def _flag_duplicates(rows: DataFrame, n_rows: int, max_words: int) -> DataFrame:
    """Both passes, over `rows` that have the columns of a `_digest`."""
    n_words = n_rows // _ROWS_PER_WORD + 1
    repeats = _build_duplicate_filter(rows, n_words, max_words)

    addressed = rows.withColumn("word", _filter_word_index(n_words) % max_words)
    probed = addressed.join(broadcast(repeats), "word", "left")
    mask = reduce(lambda a, b: a.bitwiseOR(b), _filter_bit_masks())
    may_repeat = coalesce("bits", lit(0)).bitwiseAND(mask) == mask
    unique = probed.filter(~may_repeat).withColumns(
        {
            "group_size": lit(1).cast("bigint"),
            "keep_id": col("doc_id"),
            "kept": lit(True),
        }
    )
    compared = _resolve_duplicates(probed.filter(may_repeat).drop("word", "bits"))
    columns = list(dict.fromkeys([*rows.columns, *_OUTPUT_COLUMNS]))
    return unique.select(columns).union(compared.select(columns))


def _filter_word_index(n_words: int) -> Column:
    return pmod(xxhash64("text_sha256"), lit(n_words))


def _filter_bit_masks() -> list[Column]:
    def bit(lane: int) -> Column:
        place = (
            pmod(F.hash("text_sha256", lit(lane)), lit(_LANE_BITS)) + lane * _LANE_BITS
        )
        return call_function("shiftleft", lit(1).cast("bigint"), place)

    return [bit(lane) for lane in range(_LANES)]


def _build_duplicate_filter(rows: DataFrame, n_words: int, max_words: int) -> DataFrame:
    """The `bits` of each `word` of the filter, leaving out words with too few to hold a hash."""
    counters = rows.select(
        _filter_word_index(n_words).alias("word"),
        explode(array(*_filter_bit_masks())).alias("bit"),
    )
    words = (
        counters.groupBy("word", "bit")
        .count()
        .filter("count > 1")
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
        .filter(bit_count("bits") >= _LANES)
    )
    folded = words.groupBy((col("word") % max_words).alias("word"))
    return materialize(folded.agg(bit_or("bits").alias("bits")), "bloom-filter")


def _resolve_duplicates(candidates: DataFrame) -> DataFrame:
    candidates = candidates.withColumn("row", monotonically_increasing_id())
    candidates = materialize(candidates, "possible-repeats")
    merit = struct(-col("length"), isnull("doc_id"), "doc_id", "row")
    groups = candidates.groupBy("text_sha256").agg(
        count("*").alias("group_size"), F.min(merit).alias("best")
    )
    return lookup(candidates, groups, ["text_sha256"], salted=True).withColumns(
        {"keep_id": col("best.doc_id"), "kept": col("best.row") == col("row")}
    )
