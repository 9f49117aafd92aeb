"""Removing personal data, and the words that would give it away. Built-in functions only.

Patterns find the protected entities. A word may still identify one, such as a rare surname that
always stands beside the same address. The corpus tells how much: of the information content of an
entity c, IC = -log p(c), a term t discloses their pointwise mutual information
PMI = log(p(c, t) / (p(c) p(t))), where p is a share of all documents (Sanchez and Batet,
"C-sanitized", JASIST 2016). A word that discloses too much is generalised to its first letters, or
removed if those still do.
"""

import operator
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_sort,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    explode_outer,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from amberline.llm.columns import (
    let,
    restore_columns,
    prefix_scan,
    stash_columns,
    sorted_contains,
    sanitize_text,
)
from amberline.llm.disclosure import DisclosureThreshold, find_disclosing_terms
from amberline.operators.relational import lookup
from amberline.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD_PATTERN = r"[\p{L}\p{M}]++"
_GENERALISED_PREFIX_LENGTH = 3


class Detector(NamedTuple):
    """A kind of entity: the matches of a Java pattern that are valid, and when two are the same."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower
    # The inside of a character class of which every match has a member. Other texts are skipped.
    clue: str = r"\s\S"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_card(match: Column) -> Column:
    def luhn_term(character: Column, place: Column) -> Column:
        scaled = character.cast("int") * (place % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    passes = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return length(_extract_digits(match)).between(13, 19) & passes


# Possessive quantifiers and look-behinds change no match. They keep long runs of letters or digits
# from taking quadratic time or overflowing the stack.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip, clue=string.digits
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _is_card,
        _extract_digits,
        clue=string.digits,
    ),
    Detector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits, clue="+"
    ),
)


def sanitise(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    *,
    max_disclosure: float = 0.9,
) -> DataFrame:
    """Add `spans`, records of kind, start, end and replacement, and the `sanitised_text`.

    Offsets count code points, and ends are exclusive. Spans are listed by detector, followed by
    those of the kind "term", and then by start. Those of different detectors may overlap.

    A term occurs with an entity if a document holds both, however far apart they stand in it. It
    reveals the entity if PMI / IC exceeds `max_disclosure`. Every such pair is scored, one seen
    only once too. For thin evidence, p(c | t) is smoothed by half a document with the entity and
    half a document without (Jeffreys' prior). A document where they occur together loses the term
    throughout. One without entities, a null or empty one too, has no spans and stays as it is.

    Texts are searched whole. Every row is returned, repeated ones too, with its other columns; any
    that has an added name is replaced.
    """
    rows = stash_columns(docs, text=sanitize_text())
    text, entities = col("text"), col("entities")
    has_clue = text.rlike(f"[{''.join(detector.clue for detector in detectors)}]")
    found = _detect_entities(text, detectors)
    is_private = when(has_clue, size(found) > 0).otherwise(False)
    private = materialize(
        rows.filter(is_private).withColumns(
            {"entities": found, "row": monotonically_increasing_id()}
        ),
        "private-documents",
    )

    threshold = DisclosureThreshold(max_disclosure, rows.count())
    revealing = find_disclosing_terms(
        _get_term_uses(rows, private), _get_entity_mentions(private), threshold
    )
    masks = transform(entities, lambda entity: entity.dropFields("entity"))
    term_spans = when(
        isnotnull("terms"), _find_term_spans(text, entities, col("terms"))
    )
    spans = concat(masks, coalesce(term_spans, array()))
    marked = private.join(revealing, "row", "left").withColumn("spans", spans)
    cleaned = restore_columns(
        marked, docs, "spans", sanitised_text=_replace(text, col("spans"))
    )
    untouched = restore_columns(
        rows.filter(~is_private), docs, spans=array(), sanitised_text=text
    )
    return cleaned.union(untouched)


def _get_entity_mentions(private: DataFrame) -> DataFrame:
    """Each `entity` of each `row`, and the number of documents `with_entity`.

    Entities that are in the very same documents are disclosed by the same terms, so one stands for
    them all.
    """
    entity = explode(array_distinct("entities.entity")).alias("entity")
    mentions = private.select("row", entity)
    its_rows = _named_struct(first=F.min("row"), digest=bit_xor(xxhash64("row")))
    representatives = (
        mentions.groupBy("entity")
        .agg(count("*").alias("with_entity"), its_rows.alias("rows"))
        .groupBy("with_entity", "rows")
        .agg(F.min("entity").alias("entity"))
    )
    return lookup(mentions, representatives.drop("rows"), ["entity"], salted=True)


def _get_term_uses(corpus: DataFrame, private: DataFrame) -> DataFrame:
    """Each `term` of each `row` of `private`, and the number of all documents `with_term`."""
    text = col("text")
    terms = _expand_terms(_words(text))
    # A word that is glued to an entity only shows once the entity is cut out.
    gaps = _find_gaps(text, _sort_by_start(col("entities")))
    only_in_gaps = array_except(
        _expand_terms(_words(array_join(gaps["text"], " "))), terms
    )
    glued = materialize(
        private.select("row", explode(only_in_gaps).alias("term")), "glued-terms"
    )

    term = explode_outer(terms).alias("term")
    used = corpus.select(term).union(glued.select("term"))
    with_term = used.groupBy("term").agg(count("*").alias("with_term"))
    return lookup(
        private.select("row", term).union(glued), with_term, ["term"], salted=True
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _expand_terms(words: Column) -> Column:
    """The distinct `words` and their generalisations."""
    return let(
        array_distinct(words),
        lambda distinct: concat(
            distinct, array_distinct(transform(distinct, _generalise_word))
        ),
    )


def _generalise_word(word: Column) -> Column:
    shown = least(lit(_GENERALISED_PREFIX_LENGTH), shiftright(length(word), 1))
    return concat(left(word, shown), lit("*"))


def _detect_entities(text: Column, detectors: Sequence[Detector]) -> Column:
    def of_kind(detector: Detector) -> Column:
        def span(match: Column) -> Column:
            entity = xxhash64(lit(detector.kind), detector.identity(match["text"]))
            mask = lit(f"[{detector.kind.upper()}]")
            return _make_span(detector.kind, match, mask).withField("entity", entity)

        matches = _find_matches(text, detector.pattern, lit(0))
        spans = transform(
            F.filter(matches, lambda match: detector.is_valid(match["text"])), span
        )
        return when(text.rlike(f"[{detector.clue}]"), spans).otherwise(array())

    return concat(*map(of_kind, detectors))


def _find_term_spans(text: Column, entities: Column, terms: Column) -> Column:
    def span(word: Column) -> Column:
        general = _generalise_word(lower(word["text"]))
        replacement = when(
            sorted_contains(terms, general), REDACTION_PLACEHOLDER
        ).otherwise(general)
        return _make_span("term", word, replacement)

    gaps = _find_gaps(text, _sort_by_start(entities))
    words = flatten(
        transform(
            gaps, lambda gap: _find_matches(gap["text"], _WORD_PATTERN, gap["start"])
        )
    )
    revealing = F.filter(
        words, lambda word: sorted_contains(terms, lower(word["text"]))
    )
    return transform(revealing, span)


def _replace(text: Column, spans: Column) -> Column:
    def splice(ordered: Column) -> Column:
        pieces = zip_with(
            _find_gaps(text, ordered),
            ordered,
            lambda gap, span: concat_ws("", gap["text"], span["replacement"]),
        )
        return array_join(pieces, "")

    return let(_sort_by_start(spans), splice)


def _find_matches(text: Column, pattern: str, origin: Column) -> Column:
    """The `text`, `start` and `end` of each match. Offsets are sums of the lengths before."""

    def locate(found: Column) -> Column:
        skipped = F.slice(split(text, pattern), 1, size(found))
        advances = zip_with(
            skipped, found, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            found,
            prefix_scan(advances, operator.add),
            lambda match, end: _named_struct(
                text=match, start=origin + end - length(match), end=origin + end
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate)


def _find_gaps(text: Column, ordered_spans: Column) -> Column:
    """The `start` and `text` of what lies before each span and after the last, empty or not."""

    def cut(wide: Column, spans: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            content = substring(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            # The decoder drops a leading byte order mark, so it is given one of its own.
            marked = concat(lit(b"\x00\x00\xfe\xff"), content)
            return _named_struct(start=start, text=decode(marked, "UTF-32"))

        starts = prefix_scan(array_prepend(spans["end"], 0), greatest)
        return zip_with(starts, array_append(spans["start"], length(text)), gap)

    # Finding a position in UTF-8 takes a scan from the start; in UTF-32 it doesn't.
    wide = encode(text, "UTF-32")
    return let(
        _named_struct(wide=wide, spans=ordered_spans),
        lambda it: cut(it["wide"], it["spans"]),
    )


def _sort_by_start(spans: Column) -> Column:
    return array_sort(spans, lambda a, b: a["start"] - b["start"])


def _make_span(kind: str, match: Column, replacement: Column) -> Column:
    start, end = match["start"], match["end"]
    return _named_struct(kind=lit(kind), start=start, end=end, replacement=replacement)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
