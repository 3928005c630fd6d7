"""Language identification by the cross-entropy of a text under one character model per language."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    BLOCK_BYTES,
    Batches,
    apply_blockwise,
    split_batches_by_size,
    concat_code_points,
    normalize_unicode,
    sizes_to_offsets,
    concat_ranges,
    build_unicode_category_table,
)
from tallyhouse.llm.expressions import nested_literal
from tallyhouse.llm.kneser_ney import (
    NGRAM_ORDER,
    SYMBOL_BITS,
    Level,
    fit_model_entries,
    fit_levels,
    levels_from_entries,
    iter_required_entries,
    compute_surprisals,
)
from tallyhouse.llm.workspace import Materializer, materialize, workspace

UNDETERMINED = "und"

_WORD_SEPARATOR = ord(" ")
_COUNTS_SCHEMA = "lang string, fold bigint, gram bigint, count bigint"
_FIT_SCHEMA = "struct<lang: string, entropy: double, mixed_entropy: double, posterior: double, symbols: bigint>"
# Texts are hashed into folds. Fold 0 is held out for calibration, which needs _MIN_RESERVED texts per language.
_FOLDS, _MIN_RESERVED = 5, 5
# Column names for the n-gram counts that exclude each fold.
_HOLDOUT_COLUMNS = [f"without_{fold}" for fold in range(_FOLDS)]
# Cross-entropy variance shrinks with text length until, at about this length, topic variation dominates.
_VARIANCE_SCALE_SYMBOLS = 500
# A mixed-language text may switch language once per segment of this length, roughly a clause.
_SEGMENT_SYMBOLS = 32
# Lower bound on the standard deviation for long texts, in bits per symbol.
_MIN_DEVIATION = 0.05
# A held-out text this many standard deviations above its language's median is treated as mislabelled.
_OUTLIER_DEVIATIONS = 14
# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class Alphabet:
    """Encodes text as 16-bit symbols: lowercase letters, combining marks and one separator between words."""

    symbols: np.ndarray
    is_letter: np.ndarray

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, and per-text offsets. Texts without letters have no n-grams."""
        code_points, offsets = concat_code_points(
            texts,
            lambda text: f"{' ' * (NGRAM_ORDER - 1)}{normalize_unicode('NFC', text).lower()} ",
        )
        symbols = self.symbols[code_points]
        in_word = symbols != _WORD_SEPARATOR
        has_letter = np.logical_or.reduceat(self.is_letter[symbols], offsets[:-1])
        is_scored = (in_word | np.roll(in_word, 1)) & np.repeat(
            has_letter, np.diff(offsets)
        )
        is_used = is_scored.copy()
        is_used[offsets[:-1, None] + np.arange(NGRAM_ORDER - 1)] = True
        # Once reversed, NGRAM_ORDER adjacent symbols have the memory layout of a packed n-gram.
        reversed_symbols = np.concatenate(
            [symbols[is_used][::-1], np.zeros(NGRAM_ORDER, "<u2")]
        )
        ngrams = np.ndarray(
            len(reversed_symbols) - NGRAM_ORDER, "<u8", reversed_symbols, strides=(2,)
        )[::-1]
        return ngrams[is_scored[is_used]], sizes_to_offsets(
            np.add.reduceat(is_scored, offsets[:-1], dtype=np.int64)
        )


@cache
def _build_alphabet() -> Alphabet:
    categories = build_unicode_category_table()
    limit = 2**SYMBOL_BITS
    code_points = np.arange(len(categories))
    # Map letters beyond 16 bits into the surrogate range, which valid text never uses.
    codes = np.where(code_points < limit, code_points, 0xD800 + code_points % 0x800)
    symbols = np.where(
        (categories == b"L") | (categories == b"M") & (code_points < limit),
        codes,
        _WORD_SEPARATOR,
    ).astype("<u2")
    return Alphabet(
        symbols, np.bincount(symbols[categories == b"L"], minlength=limit) > 0
    )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram models and their calibration statistics.

    `usual` is the mean cross-entropy per language, and `deviation` its standard deviation in long texts.
    For a cross-fitted model, `without_fold` holds one model per fold, trained without that fold.
    A model too large to send to tasks keeps its parameters in the `entries` DataFrame and has empty levels.
    """

    alphabet: Alphabet
    languages: dict[str, list[Level]]
    usual: dict[str, float] = field(default_factory=dict)
    deviation: float = _MIN_DEVIATION
    without_fold: tuple[LanguageModel, ...] = ()
    entries: DataFrame | None = None

    def best_fit(self, texts: pa.Array) -> pa.StructArray:
        """Return the language with the lowest cross-entropy for each text; see `_FIT_SCHEMA`."""
        if self.entries is not None:
            raise ValueError(
                "This model lies in a table; apply it with identify_language"
            )
        ngrams, offsets = self.alphabet.grams(texts)
        sizes = np.diff(offsets)
        is_scorable = (sizes > 0) & bool(self.languages)
        bits = np.zeros((max(len(self.languages), 1), len(sizes)))
        mixed_bits = np.zeros(len(sizes))
        if is_scorable.any():
            encoded = pa.array(ngrams).dictionary_encode()
            surprisals = compute_surprisals(
                list(self.languages.values()), encoded.dictionary.to_numpy()
            )
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            segment_counts = -(-sizes // _SEGMENT_SYMBOLS)
            starts = np.repeat(
                offsets[:-1], segment_counts
            ) + _SEGMENT_SYMBOLS * concat_ranges(
                np.zeros_like(segment_counts), segment_counts
            )
            segment_bits = np.array(
                [
                    np.add.reduceat(surprisal[ngram_indices], starts)
                    for surprisal in surprisals
                ]
            )
            first_segments = sizes_to_offsets(segment_counts)[:-1][is_scorable]
            bits[:, is_scorable] = np.add.reduceat(segment_bits, first_segments, axis=1)
            # Score each segment with its best language, plus the bits needed to encode that choice.
            mixed_bits[is_scorable] = np.add.reduceat(
                segment_bits.min(0) + math.log2(len(surprisals)), first_segments
            )
        fields = {
            "lang": pa.array(list(self.languages), pa.string()).take(
                pa.array(bits.argmin(0), mask=~is_scorable)
            ),
            "entropy": pa.array(bits.min(0) / np.maximum(sizes, 1), mask=~is_scorable),
            "mixed_entropy": pa.array(
                np.minimum(mixed_bits, bits.min(0)) / np.maximum(sizes, 1),
                mask=~is_scorable,
            ),
            "posterior": pa.array(is_scorable / np.exp2(bits.min(0) - bits).sum(0)),
            "symbols": pa.array(sizes),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def unseen_fit(self, texts: pa.Array, folds: pa.Array) -> pa.StructArray:
        """Like `best_fit`, but score each text out-of-fold if the model is cross-fitted."""
        if not self.without_fold:
            return self.best_fit(texts)
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(_FOLDS)
        ]
        fits = [
            model.best_fit(texts.take(indices))
            for model, indices in zip(self.without_fold, fold_indices)
            if len(indices)
        ]
        return pa.concat_arrays(fits).take(np.argsort(np.concatenate(fold_indices)))


def _assign_fold() -> Column:
    """Assign a fold by text hash, so that duplicate texts cannot leak across folds."""
    return F.pmod(F.xxhash64("text"), F.lit(_FOLDS))


def _count_ngrams(labelled_df: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Count n-grams per language, in total (`all`) and excluding each fold (`_HOLDOUT_COLUMNS`)."""

    def count_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, block_bytes=4 * BLOCK_BYTES):
            for group_key in (
                pa.table(batch).group_by(["lang", "fold"]).aggregate([]).to_pylist()
            ):
                in_group = pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group_key.items())
                )
                ngrams = alphabet.grams(batch["text"].filter(in_group))[0].view(
                    np.int64
                )
                distinct_ngrams, counts = pa.array(ngrams).value_counts().flatten()
                key_columns = {
                    name: pa.repeat(value, len(distinct_ngrams))
                    for name, value in group_key.items()
                }
                yield pa.record_batch(
                    {**key_columns, "gram": distinct_ngrams, "count": counts}
                )

    holdout_sums = [
        F.expr(f"sum(if(fold = {fold}, 0, count)) AS {name}")
        for fold, name in enumerate(_HOLDOUT_COLUMNS)
    ]
    return (
        labelled_df.mapInArrow(count_batches, _COUNTS_SCHEMA)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("all"), *holdout_sums)
    )


def _fit_local_model(
    counts: pa.Table, count_column: str, alphabet: Alphabet
) -> LanguageModel:
    counts = counts.filter(pc.field(count_column) > 0)
    languages = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        languages[lang] = fit_levels(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts[count_column].to_numpy(),
        )
    return LanguageModel(alphabet, languages)


def _fit_distributed_models(
    counts_df: DataFrame,
    count_columns: list[str],
    alphabet: Alphabet,
    materializer: Materializer,
) -> list[LanguageModel]:
    """Fit and materialize one model per count column in Spark.

    The distributed equivalent of `_fit_local_model`, for when there are too many n-grams to collect.
    """
    unpivoted_df = counts_df.unpivot(
        ["lang", "gram"], count_columns, "name", "count"
    ).filter("count > 0")
    entries_df = materialize(
        fit_model_entries(unpivoted_df, ["name", "lang"], materializer)
    )
    model_keys = sorted(unpivoted_df.select("name", "lang").distinct().collect())
    empty_levels = levels_from_entries(entries_df.limit(0).toArrow())
    return [
        LanguageModel(
            alphabet,
            {row.lang: empty_levels for row in model_keys if row.name == name},
            entries=entries_df.filter(F.col("name") == name).drop("name"),
        )
        for name in count_columns
    ]


def _override_languages(
    fold_model: LanguageModel, full_model: LanguageModel, override_langs: list[str]
) -> LanguageModel:
    """Return a copy of `fold_model` that takes the languages in `override_langs` from `full_model`."""
    languages = dict(
        sorted(
            (
                fold_model.languages
                | {lang: full_model.languages[lang] for lang in override_langs}
            ).items()
        )
    )
    if full_model.entries is None:
        return replace(fold_model, languages=languages)
    is_overridden = F.col("lang").isin(override_langs)
    entries_df = fold_model.entries.filter(~is_overridden).unionByName(
        full_model.entries.filter(is_overridden)
    )
    return replace(fold_model, languages=languages, entries=entries_df)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _score_by_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `digest` and `fit` of each distinct text, using a model stored in a DataFrame.

    Texts are hash-partitioned into blocks, each within a single fold. Each block is joined to only
    the model entries its n-grams need, which gives the same scores as the full model.
    """
    scoring_models = model.without_fold or (model,)
    alphabet = model.alphabet
    languages_by_model = [
        list(scoring_model.languages) for scoring_model in scoring_models
    ]

    def get_required_keys(group_key: tuple, rows: pa.Table) -> pa.Table:
        required_entries = iter_required_entries(
            alphabet.grams(rows["text"].combine_chunks())[0]
        )
        return pa.concat_tables(
            pa.table(
                {
                    "block": pa.repeat(group_key[0], len(keys)),
                    "part": np.full(len(keys), part, np.int32),
                    "key": keys,
                }
            )
            for part, keys in required_entries
        )

    def score_block(group_key: tuple, rows: pa.Table, entries: pa.Table) -> pa.Table:
        languages = languages_by_model[group_key[0].as_py() % len(languages_by_model)]
        levels = {
            lang: levels_from_entries(entries.filter(pc.field("lang") == lang))
            for lang in languages
        }
        fits = LanguageModel(alphabet, levels).best_fit(rows["text"].combine_chunks())
        return pa.table({"digest": rows["digest"], "fit": fits})

    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = _FOLDS * (1 + total_bytes // (_FOLDS * BLOCK_BYTES))
    entry_dfs = (
        scoring_model.entries.withColumn("judge", F.lit(i))
        for i, scoring_model in enumerate(scoring_models)
    )
    with workspace(docs.sparkSession) as materializer:
        texts_df = (
            docs.select("text")
            .fillna("")
            .distinct()
            .withColumn("digest", _digest(F.col("text")))
        )
        texts_df = materializer(
            texts_df.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(num_blocks)))
        )
        keys_df = materializer(
            texts_df.groupBy("block").applyInArrow(
                get_required_keys, "block bigint, part int, key bigint"
            )
        )
        entries_df = keys_df.withColumn(
            "judge", F.col("block") % len(scoring_models)
        ).join(reduce(DataFrame.union, entry_dfs), ["judge", "part", "key"])
        cogrouped = texts_df.groupBy("block").cogroup(
            entries_df.drop("judge").groupBy("block")
        )
        return materialize(
            cogrouped.applyInArrow(score_block, f"digest binary, fit {_FIT_SCHEMA}")
        )


def _with_language_fits(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a `row` struct, with its `fit` as defined by `unseen_fit`."""
    row = F.struct("*").alias("row")
    if model.entries is None:
        return docs.select(
            row,
            apply_blockwise(
                model.unseen_fit, _FIT_SCHEMA, F.col("text"), _assign_fold()
            ).alias("fit"),
        )
    keyed_df = docs.select(row, _digest(F.col("text")).alias("digest"))
    return keyed_df.join(_score_by_join(docs, model), "digest", "left").drop("digest")


def _variance_ratio(num_symbols: Column) -> Column:
    """Return the ratio of cross-entropy variance in a very long text to that in a text of this length."""
    return num_symbols / (num_symbols + _VARIANCE_SCALE_SYMBOLS)


def _drop_outliers(fits_df: DataFrame) -> DataFrame:
    """Drop texts far above their language's median cross-entropy; even a few would loosen the bound for all."""
    # Rounding limits the number of distinct values the median aggregate has to buffer.
    medians = dict(
        fits_df.groupBy("lang").agg(F.median(F.round("fit.entropy", 3))).collect()
    )
    median = F.try_element_at(
        nested_literal(medians, "map<string, double>"), F.col("lang")
    )
    residual = (F.col("fit.entropy") - median) * F.sqrt(
        _variance_ratio(F.col("fit.symbols"))
    )
    mad = fits_df.agg(F.median(F.round(F.abs(residual), 3))).first()[0] or 0.0
    return fits_df.filter(
        residual <= _OUTLIER_DEVIATIONS * max(_MAD_SCALE_FACTOR * mad, _MIN_DEVIATION)
    )


def _calibrate_model(
    model: LanguageModel,
    fold_model: LanguageModel,
    holdout_df: DataFrame,
    materializer: Materializer,
) -> LanguageModel:
    """Return `model` with the cross-entropy mean and deviation that `fold_model` yields on held-out texts."""
    fits_df = materializer(
        _with_language_fits(holdout_df, fold_model).select("row.lang", "fit")
    )
    weight = _variance_ratio(F.col("fit.symbols"))
    entropy = F.col("fit.entropy")
    mean = F.sum(weight * entropy) / F.sum(weight)
    sum_of_squares = F.sum(weight * entropy * entropy) - mean * mean * F.sum(weight)
    moments = (
        _drop_outliers(fits_df.filter("lang = fit.lang"))
        .groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            mean.alias("mean"),
            sum_of_squares.alias("squares"),
        )
        .filter(F.col("texts") >= _MIN_RESERVED)
        .collect()
    )
    variance = sum(row.squares for row in moments) / max(
        sum(row.texts - 1 for row in moments), 1
    )
    # Round away floating-point differences caused by Spark's nondeterministic summation order.
    mean_entropies = {row.lang: round(row.mean, 6) for row in moments}
    return replace(
        model,
        usual=mean_entropies,
        deviation=round(math.sqrt(max(variance, _MIN_DEVIATION**2)), 6),
    )


def train_language_model(
    docs: DataFrame, max_grams: int = 2_000_000, cross_fit: bool = False
) -> LanguageModel:
    """Train a model on the full `text` of each row, skipping rows with a null `lang` or `text`.

    N-grams are counted without sampling or pruning. A model with up to `max_grams` n-grams is
    collected and sent to every task. A larger one stays in a DataFrame and is joined to the texts,
    with identical results. The expected cross-entropy of unseen text is calibrated with a second
    model that holds out one of the five folds.

    A model underestimates the cross-entropy of its own training data. To score the training rows,
    set `cross_fit`: each text is then scored by models trained without its fold. Languages with too
    few texts to calibrate keep their full model, since holding out a fold could leave no training data.
    """
    labelled_df = docs.select("lang", "text", _assign_fold().alias("fold")).dropna()
    alphabet = _build_alphabet()
    count_columns = ["all", *(_HOLDOUT_COLUMNS if cross_fit else _HOLDOUT_COLUMNS[:1])]
    with workspace(docs.sparkSession) as materializer:
        counts_df = materializer(
            _count_ngrams(labelled_df, alphabet).select("lang", "gram", *count_columns)
        )
        if counts_df.count() <= max_grams:
            counts_table = counts_df.toArrow()
            model, *fold_models = (
                _fit_local_model(counts_table, name, alphabet) for name in count_columns
            )
        else:
            model, *fold_models = _fit_distributed_models(
                counts_df, count_columns, alphabet, materializer
            )
        model = _calibrate_model(
            model, fold_models[0], labelled_df.filter("fold = 0"), materializer
        )
    if not cross_fit:
        return model
    uncalibrated_langs = [lang for lang in model.languages if lang not in model.usual]
    return replace(
        model,
        without_fold=tuple(
            _override_languages(fold_model, model, uncalibrated_langs)
            for fold_model in fold_models
        ),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    false_rejection_rate: float = 0.005,
    label: str | None = None,
    mixtures: bool = False,
) -> DataFrame:
    """Add `lang_pred`, `entropy` (bits per symbol), `score` and `rejected` to every row.

    By Cantelli's inequality, at most 1 / (1 + z**2) of a language's texts lie z standard deviations above
    its mean cross-entropy. A text is rejected if that bound is below `false_rejection_rate`, and `score`
    is the bound times the language's posterior. A language with too few texts to calibrate rejects none,
    unless the `label` column names a calibrated language, whose mean is then used instead.
    With `mixtures`, the bound allows a text to switch between known languages.

    A text that is null or has no letters is labelled `und`, scores 0 and is rejected. A model with no
    languages also labels all other texts `und`, but does not reject them. Ties are broken by language name.
    Only `text` and `label` are read; existing output columns are overwritten. Empty input gives empty output.
    """
    fit = F.col("fit")
    languages = [fit["lang"]] if label is None else [fit["lang"], F.col("row")[label]]
    mean_entropy = F.coalesce(
        *(
            F.try_element_at(nested_literal(model.usual, "map<string, double>"), lang)
            for lang in languages
        )
    )
    z_score = F.greatest(
        (fit["mixed_entropy" if mixtures else "entropy"] - mean_entropy)
        / model.deviation,
        F.lit(0.0),
    )
    bound = 1 / (1 + z_score * z_score * _variance_ratio(fit["symbols"]))
    result = (
        F.col("row")
        .withField("lang_pred", F.coalesce(fit["lang"], F.lit(UNDETERMINED)))
        .withField("entropy", fit["entropy"])
        .withField("score", fit["posterior"] * bound)
        .withField("rejected", (fit["symbols"] == 0) | (bound < false_rejection_rate))
    )
    return _with_language_fits(docs, model).select(result.alias("row")).select("row.*")
