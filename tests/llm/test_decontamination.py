import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from amberline.llm import queries
from amberline.llm.arrays import lengths_to_offsets
from amberline.llm.automaton import Automaton
from amberline.llm.decontamination import find_contamination
from amberline.llm.plain_sql import BENCHMARK_CONTAMINATION_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_prose,
)
from tests.support.duck import Duck
from tests.support.rows import assert_same_rows


def make_benchmark(spark, items):
    ids = [item_id for item_id, _ in items]
    texts = [text for _, text in items]
    return make_documents(spark, texts, ids).toDF("item_id", "text")


def find_words(text):
    lowercased = (text or "").encode().lower().decode()
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_contamination(text, items, window):
    matches = find_words(text)
    words = [match[0] for match in matches]
    hits = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                hits.update(range(i, i + width))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hits.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], len(run), matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return len(words), len(hits), spans, sorted(map(str, item_ids - {None}))


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.integers(1, 3), min_size=1, max_size=6)
    ),
    strategies.lists(strategies.integers(0, 3), min_size=130, max_size=200),
)
def test_automaton_finds_all_matches(patterns, text):
    lengths = np.array(list(map(len, patterns)), np.int64)
    symbols = np.array(sum(patterns, []), np.int64)
    automaton, terminal_nodes = Automaton.build(
        symbols, lengths_to_offsets(lengths)[:-1], lengths
    )
    assert set(zip(*automaton.scan(np.array(text)))) == {
        (start + len(pattern) - 1, node)
        for pattern, node in zip(patterns, terminal_nodes)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }


def test_contamination_matches_brute_force(spark):
    rng = Random(3)

    def generate_text(n_words):
        words = rng.choices(["a", "B", "ab", "é", "É", "7", "😀"], k=n_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_"]) for word in words
        ).rstrip()

    items = [(n * 3, generate_text(n)) for n in range(2, 9)]
    items += [
        (1, None),
        (2, "?!"),
        (None, "x"),
        (6, "漢字かな"),
        (100, items[-1][1]),
        items[0],
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randint(0, 30)) for _ in range(300))]
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), window=4
    )
    actual = [row[1:] for row in sorted(result_df.drop("text").collect())]
    assert actual == [reference_contamination(text, items, 4) for text in texts]


def test_span_offsets_index_original_text_in_long_document(spark):
    passage = "ONE, two;  three\nfour (five) six-seven eight 9 Zéhn"
    text = f"{generate_prose(400_000, 1)} «…» {passage}. {generate_prose(10, 2)}"
    benchmark_df = make_benchmark(
        spark, [(5, "zero one two three four five six seven eight 9 zéhn eleven")]
    )
    result_df = find_contamination(
        make_documents(spark, [text, passage[5:]]), benchmark_df
    )
    [span], nine_word_spans = collect_column_by_id(result_df, "spans")
    assert (text[span.start : span.end], nine_word_spans) == (passage, [])


def test_large_benchmark_scans_source_corpus_once(spark, tmp_path, capsys):
    words_expr = "transform(sequence(0, 19), place -> md5(concat(id, ' ', place)))"
    benchmark_df = spark.range(9_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    leaked_texts = [
        row.text for row in benchmark_df.filter("item_id IN (0, 8999)").collect()
    ]
    make_documents(spark, ["clean", " and ".join(leaked_texts)]).write.parquet(
        str(tmp_path / "corpus")
    )
    result_df = find_contamination(
        spark.read.parquet(str(tmp_path / "corpus")), benchmark_df
    )
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert all(str(tmp_path) in path for path in result_df.inputFiles())
    assert collect_column_by_id(result_df, "item_ids") == [[], ["0", "8999"]]
    with pytest.raises(ValueError, match="max_item_bytes"):
        find_contamination(result_df, benchmark_df, max_item_bytes=5_000_000)


def test_empty_benchmark_has_no_matches(spark):
    result_df = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert result_df.select("n_words", "n_hit", "spans", "item_ids").first() == (
        2,
        0,
        [],
        [],
    )


def test_contamination_query_matches_reference_sql(spark, folder_of):
    expected = Duck(folder_of("sf0.01")).query(BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_contamination(spark, folder_of("sf0.01")), expected
    )
