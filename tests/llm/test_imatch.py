import random
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from runledger.llm.imatch import build_lexicon, compute_fingerprints, estimate_jaccard
from runledger.session import scoped_settings
from tests.compare import assert_rows, collect_plan_metrics, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_random_words, prose


def test_first_signature_hashes_sorted_terms_in_frequency_band(spark):
    texts = [prose(seed, 80).title() for seed in range(100)]
    term_sets = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    in_band_rows = [
        (n, [term for term in terms if 100**0.2 <= doc_freqs[term] <= 100**0.8])
        for n, terms in enumerate(term_sets)
    ]
    signature_expr = (
        "hex(xxhash64(sort_array(transform(terms, term -> xxhash64(term)))))"
    )
    expected_df = spark.createDataFrame(
        in_band_rows, "doc_id long, terms array<string>"
    ).selectExpr("doc_id", signature_expr)
    docs_df = documents(spark, list(enumerate(texts)))
    first_signatures_df = compute_fingerprints(docs_df, build_lexicon(docs_df)).select(
        "doc_id", F.substring_index("fingerprint", ",", 1)
    )
    assert_rows(first_signatures_df, expected_df.collect())
    assert not re.search(
        "EvalPython|Pandas|Arrow", get_physical_plan(first_signatures_df)
    )


def test_similarity_decreases_with_edit_count(spark):
    texts = [prose(seed, 400) for seed in range(60)]
    lexicon_df = build_lexicon(documents(spark, list(enumerate(texts))))
    reordered = [
        " ".join(random.Random(0).sample(text.split(), 400)) + " UNSEEN, an"
        for text in texts
    ]
    versions = [
        texts,
        reordered,
        *([replace_random_words(text, 0, n) for text in texts] for n in (4, 100)),
        texts[::-1],
    ]
    rows = [
        (version, n, text)
        for version, version_texts in enumerate(versions)
        for n, text in enumerate(version_texts)
    ]
    fingerprints_df = compute_fingerprints(
        spark.createDataFrame(rows, "version int, n int, text string"),
        lexicon_df,
        ["version", "n"],
    )
    pairs_df = fingerprints_df.join(
        fingerprints_df.where("version = 0").selectExpr("n", "fingerprint AS original"),
        "n",
    )
    means = dict(
        pairs_df.groupBy("version")
        .agg(F.avg(estimate_jaccard("original", "fingerprint")))
        .collect()
    )
    assert (
        means[0] == means[1] == 1 > means[2] > 0.95 > means[3] > 0.7 and means[4] < 0.3
    )


@pytest.mark.parametrize("terms", [40, 800])
def test_jaccard_estimate_is_accurate_for_short_and_long_documents(spark, terms):
    words = [f"w{i}" for i in range(20_000)]
    lexicon_df = spark.createDataFrame(zip(words), "word string").select(
        F.xxhash64("word").alias("term")
    )
    samples = [random.Random(pair_id).sample(words, terms) for pair_id in range(200)]
    overlapping_slices = (slice(terms // 5, None), slice(-terms // 5))
    rows = [
        (pair_id, " ".join(sample[span]))
        for pair_id, sample in enumerate(samples)
        for span in overlapping_slices
    ]
    grouped_fingerprints = compute_fingerprints(
        documents(spark, rows), lexicon_df
    ).groupBy("doc_id")
    estimates_df = grouped_fingerprints.agg(
        estimate_jaccard(F.min("fingerprint"), F.max("fingerprint")).alias("estimate")
    )
    assert estimates_df.agg(F.avg("estimate")).first()[0] == pytest.approx(
        0.6, abs=0.07
    )


def test_shuffle_join_and_broadcast_join_produce_same_fingerprints(spark, monkeypatch):
    docs_df = documents(spark, [(seed, prose(seed, 80)) for seed in range(50)])
    lexicon_df = build_lexicon(docs_df)
    expected = compute_fingerprints(docs_df, lexicon_df).collect()
    monkeypatch.setattr("runledger.llm.imatch._MOST_BROADCAST_TERMS", 10)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_df = compute_fingerprints(docs_df, lexicon_df)
        assert_rows(shuffle_join_df, expected)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 50) for seed in range(30)),
        prose(0, 60_000),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, texts[9]), (10, texts[10])])
    rows = compute_fingerprints(docs_df, build_lexicon(docs_df)).collect()
    fingerprints = dict(rows)
    assert (
        len(rows) == len(texts) + 1
        and fingerprints[0] == fingerprints[1]
        and fingerprints[None] == fingerprints[9]
    )
    assert len(set(fingerprints.values())) == len(texts) - 1
    empty_df = documents(spark, [])
    assert compute_fingerprints(empty_df, build_lexicon(empty_df)).collect() == []


def make_lexicon(spark, in_band_words, frequent_words):
    rows = [(word, False) for word in in_band_words] + [
        (word, True) for word in frequent_words
    ]
    return spark.createDataFrame(rows, "word string, frequent boolean").selectExpr(
        "xxhash64(word) term", "frequent"
    )


def test_in_band_terms_are_not_aggregated_as_individual_rows(spark):
    in_band_words = [f"b{i}" for i in range(100)]
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join([*in_band_words, "the", f"rare{doc_id}"]))
            for doc_id in range(200)
        ],
    )
    plan_nodes = collect_plan_metrics(
        compute_fingerprints(docs_df, make_lexicon(spark, in_band_words, ["the"]))
    )
    agg_index = max(i for i, (name, _) in enumerate(plan_nodes) if "Aggregate" in name)
    agg_input_count = next(
        metrics["numOutputRows"]
        for _, metrics in plan_nodes[agg_index + 1 :]
        if "numOutputRows" in metrics
    )
    assert agg_input_count == 200 * 3


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_edge_case_signatures_hash_expected_terms(spark, monkeypatch, most_broadcast):
    # Each case is an id, a text, and the in-band and high-frequency terms hashed into its first signature.
    cases = [
        (1, "a b rare the", ["a", "b"], []),
        (1, "rare B a", ["a", "b"], []),
        (1, "the a A", ["a"], []),
        (None, "b", ["b"], []),
        (None, "the of rare odd", [], ["the", "of"]),
        (2, "the of rare odd stray", [], []),
        (3, "a the of to in on", ["a"], ["the", "of", "to", "in", "on"]),
        (4, "rare", [], []),
        (5, " ?! ", [], []),
        (6, "", [], []),
        (None, None, [], []),
    ]
    primary_expr, secondary_expr = (
        f"sort_array(transform({column}, word -> xxhash64(word)))"
        for column in ("own", "secondary")
    )
    signature_expr = f"hex(IF(size(own || secondary) > 0, xxhash64({primary_expr}, {secondary_expr}), xxhash64(coalesce(text, ''))))"
    expected_df = spark.createDataFrame(
        cases, "doc_id long, text string, own array<string>, secondary array<string>"
    )
    docs_df = documents(spark, [case[:2] for case in cases] * 3 + [(6, None)])
    monkeypatch.setattr("runledger.llm.imatch._MOST_BROADCAST_TERMS", most_broadcast)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fingerprints_df = compute_fingerprints(
            docs_df,
            make_lexicon(spark, ["a", "b"], ["the", "of", "to", "in", "on"]),
            subsets=1,
        )
        first_signatures_df = fingerprints_df.select(
            "doc_id", F.substring_index("fingerprint", ",", 1)
        )
        assert_rows(
            first_signatures_df,
            expected_df.selectExpr("doc_id", signature_expr).collect(),
        )


def estimate_pair_similarities(spark, corpus, pairs):
    lexicon_df = build_lexicon(documents(spark, list(enumerate(corpus))))
    rows = [(pair_id, text) for pair_id, pair in enumerate(pairs) for text in pair]
    grouped_fingerprints = compute_fingerprints(
        documents(spark, rows), lexicon_df
    ).groupBy("doc_id")
    estimates_df = grouped_fingerprints.agg(
        estimate_jaccard(F.min("fingerprint"), F.max("fingerprint"))
    )
    return [estimate for _, estimate in sorted(estimates_df.collect())]


def test_near_duplicates_stay_similar_when_they_are_a_third_of_corpus(spark):
    original = prose(0, 200)
    unrelated = [prose(seed, 200) for seed in range(1, 601)]
    # Synthetic edits: replace either one word or the entire last quarter of the text.
    variants = [replace_random_words(original, seed, 1) for seed in range(300)]
    rewritten = [
        " ".join(original.split()[:150] + other.split()[:50])
        for other in unrelated[:100]
    ]
    pairs = [(original, text) for text in (*variants, *rewritten, *unrelated)]
    estimates = estimate_pair_similarities(spark, variants + unrelated, pairs)
    assert min(estimates[:300]) > 0.8
    assert min(estimates[300:400]) > 0 and fmean(estimates[300:400]) > 0.4
    assert fmean(estimates[400:]) < 0.05


def test_single_shared_word_does_not_merge_duplicate_clusters(spark):
    text_a, text_b = (" ".join(f"{prefix}{i}" for i in range(100)) for prefix in "ab")
    shared_word_pair = (f"{text_a} stray", f"{text_b} stray")
    corpus = [
        *[text_a, text_b] * 300,
        *shared_word_pair * 10,
        *(prose(seed, 20) for seed in range(280)),
    ]
    assert estimate_pair_similarities(spark, corpus, [shared_word_pair]) == [0]


def test_adding_one_word_keeps_similarity_high_at_any_frequent_term_ratio(spark):
    frequent_text = " ".join(f"a{i}" for i in range(60))
    in_band_words = [f"b{i}" for i in range(100)]
    extended_texts = [
        " ".join([frequent_text, *in_band_words[:count]]) for count in range(101)
    ]
    corpus = [frequent_text] * 290 + extended_texts[-1:] * 10
    assert (
        min(estimate_pair_similarities(spark, corpus, pairwise(extended_texts))) > 0.8
    )


def test_rare_word_documents_do_not_match_on_shared_frequent_word(spark):
    corpus = [f"the a{i} b{i}" for i in range(100)]
    assert estimate_pair_similarities(spark, corpus, [corpus[:2]]) == [0]
