from __future__ import annotations

import random
import zlib
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.kneser_ney import (
    fit_levels,
    levels_from_entries,
    compute_surprisals,
)
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.stages import keep_known_languages
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    create_documents_df,
    generate_random_text,
    read_parquet_rows,
    table,
)

# Synthetic languages, each with a distinct alphabet.
ALPHABETS = {
    "latin": "aeiklmnst",
    "greek": "αεικλμνστ",
    "wide": "\U00010428\U00010429\U0001042a",
}


def create_labelled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [
        (generate_random_text(rng, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(100)
    ]
    return create_labelled_df(
        spark, [*rows, (None, "latin"), ("zzz zzz", None), ("123", "digits")]
    )


def test_held_out_accuracy(spark, medium):
    true_labels = dict(read_parquet_rows(medium, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, medium).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_model_matches_reference_kneser_ney_recursion():
    text = random.Random(1).choices(range(1, 6), [8, 4, 2, 1, 1], k=300)
    counts_by_order = {4: Counter(zip(text, text[1:], text[2:], text[3:]))}
    for order in (3, 2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def compute_probability(ngram):
        if not ngram:
            return 2**-16
        counts = counts_by_order[len(ngram)]
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 3
        )
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        lower_order_prob = compute_probability(ngram[1:])
        return (
            (
                max(counts[ngram] - discount, 0)
                + discount * len(successor_counts) * lower_order_prob
            )
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    def pack_ngrams(ngrams):
        return np.array(
            [a << 48 | b << 32 | c << 16 | d for a, b, c, d in ngrams], np.uint64
        )

    model = fit_levels(
        pack_ngrams(counts_by_order[4]), np.array(list(counts_by_order[4].values()))
    )
    test_ngrams = [(1, 1, 1, 1), (5, 5, 5, 2), (9, 1, 2, 1), (1, 1, 1, 9), (9, 9, 9, 9)]
    assert np.exp2(
        -compute_surprisals([model], pack_ngrams(test_ngrams))[0]
    ) == pytest.approx(list(map(compute_probability, test_ngrams)), rel=1e-5)
    all_continuations = pack_ngrams((1, 2, 1, symbol) for symbol in range(2**16))
    assert np.exp2(
        -compute_surprisals([model], all_continuations)
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [2_000_000, 9000])
def test_accepts_known_languages_and_rejects_unknown(spark, examples, max_grams):
    rng = random.Random(2)
    model = train_language_model(examples, max_grams)
    assert (
        sum(len(levels[-1].shares.hashes) for levels in model.languages.values())
        <= max_grams
    )
    cases = [
        (generate_random_text(rng, num_words, ALPHABETS[lang]).upper(), lang, False)
        for lang in ALPHABETS
        for num_words in (3, 90)
    ]
    cases += [(text, "und", True) for text in (None, "", " 12 ?! \U0001f600 \u0301")]
    cases += [
        (generate_random_text(rng, 250_000, ALPHABETS["latin"]), "latin", False),
        cases[0],
    ]
    result_df = identify_language(
        create_documents_df(spark, [(None, text) for text, _, _ in cases]), model
    )
    assert_rows_equal(
        result_df.select("text", "lang_pred", "rejected", "fit"),
        [(*case, "clash") for case in cases],
    )
    unknown_row = identify_language(
        create_documents_df(spark, [(1, generate_random_text(rng, 90, "aebcdfgxyz"))]),
        model,
    ).first()
    assert (
        unknown_row.lang_pred in ALPHABETS
        and unknown_row.rejected
        and unknown_row.score < 0.005
    )


@pytest.mark.parametrize("max_grams", [9000, 600])
def test_pruning_preserves_probabilities_and_backs_off_remaining_mass(
    examples, max_grams
):
    full_model = train_language_model(examples)
    pruned_model = train_language_model(examples, max_grams)
    levels = {
        lang: levels_from_entries(
            pruned_model.entries.filter(f"lang = '{lang}'").toArrow()
        )
        for lang in ALPHABETS
    }
    for lang in ALPHABETS:
        for full_level, pruned_level in zip(
            full_model.languages[lang], levels[lang], strict=True
        ):
            assert pruned_level.shares.values == pytest.approx(
                full_level.shares.get(pruned_level.shares.hashes, 0.0)
            )
            np.testing.assert_equal(astuple(pruned_level), astuple(full_level))
    all_continuations = np.arange(2**16, dtype=np.uint64) + np.uint64(
        ord("a") << 48 | ord(" ") << 32 | ord("s") << 16
    )
    assert np.exp2(
        -compute_surprisals([levels["latin"]], all_continuations)
    ).sum() == pytest.approx(1)


def test_model_too_large_to_collect_gives_same_predictions(spark, examples):
    rng = random.Random(4)
    texts = [
        generate_random_text(rng, num_words, alphabet)
        for alphabet in [*ALPHABETS.values(), "aebxyz"]
        for num_words in (1, 5, 90)
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*texts, texts[0], None, "", "12"]))
    )
    broadcast_df, joined_df = (
        identify_language(docs_df, train_language_model(examples, max_grams))
        for max_grams in (2_000_000, 600)
    )
    assert_rows_equal(joined_df, broadcast_df)


def test_drops_mislabelled_documents_and_keeps_clean_ones(spark, medium):
    rng = random.Random(3)
    clean_rows = read_parquet_rows(medium, "documents", "doc_id", "text", "lang")
    clean_rows.append((-100, generate_random_text(rng, 80, ALPHABETS["wide"]), "rare"))
    # Synthetic unknown-language texts: each has its own alphabet, appears twice and is labelled as a known language.
    alphabets = [
        "".join(chr(0x4E00 + 8 * i + offset) for offset in range(8)) for i in range(20)
    ]
    unknown_texts = [
        generate_random_text(rng, 150, alphabet)
        for alphabet in [*alphabets, "qxzjkwvy"]
    ]
    rows = [
        *clean_rows,
        *((-1 - i, text, clean_rows[0][2]) for i, text in enumerate(2 * unknown_texts)),
    ]
    docs_df = table(spark, [(*row, "s", 0) for row in rows], SCHEMAS["documents"])
    retained_rows = (
        keep_known_languages(spark, docs_df, medium).select("doc_id", "lang").collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == sorted(
        doc_id for doc_id, _, _ in clean_rows
    )
    assert dict(retained_rows)[-100] == "rare"


def test_cross_fitting_predictions_are_independent_of_model_size(spark, examples):
    docs_df = examples.union(create_labelled_df(spark, [("qxz zqx xxq", "rare")]))
    broadcast_df, joined_df = (
        identify_language(
            docs_df,
            train_language_model(docs_df, max_grams, cross_fit=True),
            label="lang",
            mixtures=True,
        )
        for max_grams in (2_000_000, 600)
    )
    assert_rows_equal(joined_df, broadcast_df)


def test_prediction_is_independent_of_other_texts_in_batch(examples):
    model = train_language_model(examples)
    texts = ["mist", "", "κλιμα.", "..salt lake"]
    unbatched_results = [model.best_fit(pa.array([text]))[0].as_py() for text in texts]
    assert model.best_fit(pa.array(texts)).to_pylist() == unbatched_results


def test_ties_are_broken_alphabetically_by_language(spark):
    model = train_language_model(
        create_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    )
    result_df = identify_language(create_documents_df(spark, [(1, "same")]), model)
    assert_rows_equal(
        result_df.select("lang_pred", "score", "rejected"), [("a", 0.5, False)]
    )


def test_empty_inputs(spark):
    model = train_language_model(create_labelled_df(spark, []))
    result_df = identify_language(
        create_documents_df(spark, [(1, "text"), (2, None)]), model
    )
    assert_rows_equal(
        result_df.select("lang_pred", "score", "rejected"),
        [("und", 0.0, False), ("und", 0.0, True)],
    )
    assert identify_language(create_documents_df(spark, []), model).count() == 0
