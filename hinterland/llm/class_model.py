"""Perplexity scoring with a class-based bigram model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class). Classes are learned by
exchange clustering; see ``word_classes``. Frequent words are clustered individually. The rest have
too little context for that and are grouped by suffix, which also gives out-of-vocabulary words a
class.

The vocabulary is a DataFrame with the exact count of every training word, with no size limit. The
most frequent words are hot keys, so their counts and classes are shipped with each task as a
lexicon, and the rest are looked up with a join. During clustering, these joined words are
identified by 64-bit hashes.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.llm.corpus import (
    LARGE_CHUNK_BYTES,
    Batches,
    select_documents,
    map_texts,
    collect_most_frequent,
)
from hinterland.llm.joined_words import OCCURRENCE_DTYPE, JoinedWords
from hinterland.llm.ragged import (
    Ragged,
    Spans,
    lower_case_words,
    mix64,
    pack_rows,
    to_arrow_strings,
    unpack_rows,
    utf8_bytes,
)
from hinterland.llm.word_classes import PSEUDO_COUNT, WordClasses, fit_word_classes
from hinterland.operators.joins import join_salted
from hinterland.runtime import Measured, persistent_stages, materialize, passing_stages

SUFFIX_BYTES = 3
# Longer words are always joined, which bounds the size of the lexicon shipped with each task.
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class Lexicon:
    """The common ``words`` and their ``counts``, most frequent first, mapped to clustering units.

    Unit 0 is the text boundary. It is followed by ``endings`` suffix buckets, then by one unit
    for each of the first ``single_words`` words.
    """

    words: pa.Array
    counts: np.ndarray
    single_words: int
    endings: int

    @property
    def unit_count(self) -> int:
        return 1 + self.endings + self.single_words

    def look_up(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for words not in the lexicon."""
        ranks = (
            pc.index_in(to_arrow_strings(words), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        units = 1 + self.endings + ranks
        bucketed_idx = np.flatnonzero(ranks >= self.single_words)
        units[bucketed_idx] = _suffix_units(words.take(bucketed_idx), self.endings)
        return units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: the ``count`` of each vocabulary ``word``, and each lexicon unit's class.

    For words clustered individually but not in the lexicon, the vocabulary's ``home`` column
    holds the assigned class.
    """

    vocabulary: Measured
    lexicon: Lexicon
    classes: WordClasses

    @property
    def texts(self) -> int:
        return int(self.classes.pairs[0].sum())

    @property
    def tokens(self) -> int:
        """The number of training tokens, including one end-of-text token per text."""
        return int(self.classes.pairs.sum())

    @property
    def distinct_tokens(self) -> int:
        return self.vocabulary.rows + (self.texts > 0)


def fit_class_model(
    docs: DataFrame,
    class_count: int = 48,
    seed_words: int = 1000,
    endings: int = 1000,
    carried_words: int = 200_000,
    min_count: int = 5,
) -> ClassModel:
    """Fit the model on all words in ``docs``, splitting on ASCII whitespace and lowercasing A-Z.

    Words that occur at least ``min_count`` times are clustered individually, and the top
    ``seed_words`` initialize the clustering. Those seeds and the ``carried_words`` most frequent
    words are shipped with each task, which affects only the query plan. Null text is treated as
    empty, and duplicate rows are counted each time.
    """
    if min(class_count, endings) < 1 or min(seed_words, carried_words) < 0:
        raise ValueError(
            "classes and endings must be positive, and numbers of words not negative"
        )
    train_df = select_documents(docs)
    vocabulary = _count_words(train_df, endings)
    short_words = vocabulary.frame.filter(
        F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH
    )
    top_words = collect_most_frequent(
        short_words, max(carried_words, seed_words), "word"
    )
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    single_word_suffixes = top_words["ending"].to_numpy()[counts >= min_count]
    lexicon = Lexicon(
        words.cast(pa.large_string()), counts, len(single_word_suffixes), endings
    )

    joined_words = materialize(
        _select_joined_words(vocabulary.frame, lexicon, min_count)
    )

    # Individually clustered words are excluded from their suffix bucket's word count, but all
    # except the seeds are initialized from that bucket.
    words_per_unit = np.repeat([0, 1], [1 + endings, lexicon.single_words])
    bucketed_words = vocabulary.frame.filter(F.col("count") < min_count)
    for unit, count in bucketed_words.groupBy("ending").count().collect():
        words_per_unit[unit] = count
    unit_to_seed = np.arange(lexicon.unit_count)
    unit_to_seed[1 + endings + seed_words :] = single_word_suffixes[seed_words:]

    with passing_stages(docs.sparkSession):
        encoded_df = materialize(_encode_texts(train_df, lexicon)).frame
        occurrence_count = (vocabulary.metrics["words"] or 0) - int(
            counts[: lexicon.single_words].sum()
        )
        neighbours = (
            _count_neighbours(encoded_df, joined_words, endings, occurrence_count)
            if joined_words.rows
            else None
        )
        units_df = encoded_df.select("units")
        classes = fit_word_classes(
            units_df, unit_to_seed, words_per_unit, class_count, neighbours
        )
        with persistent_stages():
            vocabulary = _with_assigned_classes(vocabulary, joined_words, classes.homes)
    return ClassModel(vocabulary, lexicon, replace(classes, homes=None))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return the base-10 log probability (``score``) and ``perplexity`` for each ``doc_id``.

    ``base_score`` is the log probability under a unigram model with the same smoothing.
    ``n_tokens`` counts the words plus the end-of-text token, and ``n_known`` those seen in
    training. Null or blank text is scored as just the end-of-text token. Duplicate rows are
    preserved; rows with a null id and extra columns are ignored. A model fitted on empty input
    still produces finite scores.
    """
    partial_scores = _score_common_words(
        select_documents(docs), model.lexicon, model.classes
    )
    with_row_id = partial_scores.withColumn("row", F.monotonically_increasing_id())
    scores_df = materialize(with_row_id, columnar=True).frame

    rare_words = scores_df.select("row", F.inline("rare"))
    class_change = F.struct("position", "before", "shown", "after", "home")
    # Rare words were scored as out-of-vocabulary, so only those in the vocabulary need correcting.
    corrections = (
        join_salted(rare_words, model.vocabulary, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)).alias("rare_gain"),
            F.collect_list(F.when(F.col("home") != F.col("shown"), class_change)).alias(
                "moves"
            ),
        )
    )
    corrections = _score_class_changes(corrections, model.classes.log_steps)

    log_counts = F.col("log_counts") + F.coalesce("rare_gain", F.lit(0.0))
    log_total = float(
        np.log10(model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1))
    )
    log_end_count = float(np.log10(model.texts + PSEUDO_COUNT))
    score = log_counts + F.col("log_classes") + F.coalesce("class_gain", F.lit(0.0))
    return (
        scores_df.drop("rare")
        .join(corrections, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            F.expr(
                f"n_common + coalesce(rare_known, 0) + {int(model.texts > 0)} AS n_known"
            ),
            (log_counts + log_end_count - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )
    )


def _suffix_units(words: Ragged, bucket_count: int) -> np.ndarray:
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    packed = np.uint64(0)
    for offset in range(1, SUFFIX_BYTES + 1):
        packed = (
            packed << np.uint64(8) | words.values[np.maximum(ends - offset, starts)]
        )
    return 1 + (mix64(packed) % np.uint64(bucket_count)).astype(np.int32)


def _count_words(train_df: DataFrame, endings: int) -> Measured:
    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words, counts = (
            to_arrow_strings(lower_case_words(chunk["text"])[1])
            .value_counts()
            .flatten()
        )
        return {
            "word": words,
            "ending": _suffix_units(utf8_bytes(words), endings),
            "count": counts,
        }

    partial_counts = map_texts(
        train_df, count_chunk, "word string, ending int, count long", LARGE_CHUNK_BYTES
    )
    word_counts = partial_counts.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    return materialize(word_counts, columnar=True, words=F.sum("count"))


def _hash_words(words: Ragged) -> np.ndarray:
    word_spans = Spans(np.arange(len(words) + 1), words.offsets[:-1], words.offsets[1:])
    return words.hashes(word_spans).values.view(np.int64)


def _context_values(rows: Ragged, positions: np.ndarray) -> list[np.ndarray]:
    """Return the previous, current and next value at each position, zero-padding each row."""
    padded = np.insert(rows.values, rows.offsets, 0)
    padded_idx = positions + rows.offsets.searchsorted(positions, "right")
    return [padded[padded_idx + shift] for shift in (-1, 0, 1)]


def _select_joined_words(
    vocabulary: DataFrame, lexicon: Lexicon, min_count: int
) -> DataFrame:
    """Return ``word``, ``key`` and ``unit`` for individually clustered words not in the lexicon."""
    count, word = F.col("count"), F.col("word")
    eligible_df = vocabulary.filter(count >= min_count)
    if len(lexicon.words):
        last_count = int(lexicon.counts[-1])
        last_word = lexicon.words[-1].as_py()
        is_rarer = (count < last_count) | ((count == last_count) & (word > last_word))
        eligible_df = eligible_df.filter(
            is_rarer | (F.octet_length(word) > MAX_LEXICON_WORD_LENGTH)
        )

    def add_hash_keys(chunk: pa.RecordBatch) -> dict:
        keys = _hash_words(utf8_bytes(chunk["text"]))
        return {"word": chunk["text"], "key": keys, "unit": chunk["ending"]}

    texts = eligible_df.select(word.alias("text"), "ending")
    return map_texts(texts, add_hash_keys, "word string, key long, unit int")


def _encode_texts(train_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode texts as packed ``units``, which clustering iterations read much faster than words.

    ``keys`` holds the hashes that identify the words encoded as a suffix bucket.
    """

    def encode(chunk: pa.RecordBatch) -> dict:
        texts, words = lower_case_words(chunk["text"])
        units = lexicon.look_up(words)[0]
        bucketed_idx = np.flatnonzero(units <= lexicon.endings)
        hash_halves = _hash_words(words.take(bucketed_idx)).view(np.uint32)
        return {
            "units": pack_rows(Ragged(texts.offsets, units)),
            "keys": pack_rows(
                Ragged(2 * bucketed_idx.searchsorted(texts.offsets), hash_halves)
            ),
        }

    return map_texts(train_df, encode, "units binary, keys binary", LARGE_CHUNK_BYTES)


def _count_neighbours(
    encoded_df: DataFrame, joined_words: Measured, endings: int, occurrence_count: int
) -> JoinedWords:
    """Count the left and right neighbours of each joined word.

    ``occurrence_count`` is the total number of tokens encoded as a suffix bucket.
    """

    def extract_contexts(chunk: pa.RecordBatch) -> np.ndarray:
        units = unpack_rows(chunk["units"])
        bucketed_idx = np.flatnonzero(units.values <= endings)
        keys = np.zeros(len(units.values), np.int64)
        occurrences = np.zeros(len(bucketed_idx), OCCURRENCE_DTYPE)
        keys[bucketed_idx] = unpack_rows(chunk["keys"]).values.view(np.int64)
        for word_field, context_field, values in (
            ("unit", "neighbour", units.values),
            ("key", "other", keys),
        ):
            before, occurrences[word_field], after = _context_values(
                Ragged(units.offsets, values), bucketed_idx
            )
            occurrences[context_field] = np.column_stack([after, before])
        return occurrences

    return JoinedWords.of(
        joined_words.frame, encoded_df, extract_contexts, occurrence_count
    )


def _with_assigned_classes(
    vocabulary: Measured, joined_words: Measured, assignments: Measured | None
) -> Measured:
    words = vocabulary.frame.drop("ending")
    if assignments is None:
        return vocabulary.derive(words.withColumn("home", F.lit(None).cast("int")))
    class_by_key = joined_words.derive(
        assignments.frame.selectExpr("inline(arrays_zip(keys, homes)) AS (key, home)")
    )
    class_by_word = joined_words.derive(
        joined_words.frame.join(class_by_key.join_side, "key").select("word", "home")
    )
    return materialize(
        words.join(class_by_word.shuffle_side, "word", "left"), columnar=True
    )


def _score_class_changes(df: DataFrame, log_transitions: np.ndarray) -> DataFrame:
    """Replace ``moves`` with ``class_gain``, the resulting correction to the text's score.

    Each entry in ``moves`` is a word whose assigned class differs from its suffix bucket's class.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            changes = batch["moves"]
            row_idx = np.repeat(
                np.arange(len(changes)), changes.value_lengths().to_numpy()
            )
            position, prev_class, old_class, next_class, new_class = (
                x.to_numpy() for x in changes.flatten().flatten()
            )
            prev_changed = (np.diff(position, prepend=0) == 1) & (
                np.diff(row_idx, prepend=-1) == 0
            )
            in_delta = (
                log_transitions[
                    np.where(prev_changed, np.roll(new_class, 1), prev_class), new_class
                ]
                - log_transitions[prev_class, old_class]
            )
            # Count the transition between two adjacent reassigned words once, on the second word.
            out_delta = np.where(
                np.roll(prev_changed, -1),
                0,
                log_transitions[new_class, next_class]
                - log_transitions[old_class, next_class],
            )
            gains = pa.array(
                np.bincount(row_idx, in_delta + out_delta, len(changes)), pa.float64()
            )
            yield batch.drop_columns("moves").append_column("class_gain", gains)

    schema = df.drop("moves").withColumn("class_gain", F.lit(0.0)).schema.toNullable()
    return df.withColumn("moves", F.sort_array("moves")).mapInArrow(
        score_batches, schema
    )


def _score_common_words(
    texts: DataFrame, lexicon: Lexicon, classes: WordClasses
) -> DataFrame:
    def score_chunk(chunk: pa.RecordBatch) -> dict:
        rows, words = lower_case_words(chunk["text"])
        units, counts = lexicon.look_up(words)
        rare_idx = np.flatnonzero(counts == 0)
        rare_offsets = np.searchsorted(rare_idx, rows.offsets)
        context_classes = _context_values(
            Ragged(rows.offsets, classes.of_unit[units].astype(np.int16)), rare_idx
        )
        position = (
            rare_idx - np.repeat(rows.offsets[:-1], np.diff(rare_offsets))
        ).astype(np.int32)
        rare_structs = pa.StructArray.from_arrays(
            [to_arrow_strings(words).take(rare_idx), position, *context_classes],
            ["word", "position", "before", "shown", "after"],
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": rows.lengths + 1,
            "n_common": rows.lengths - np.diff(rare_offsets),
            "log_counts": rows.sums(np.log10(counts + PSEUDO_COUNT)),
            "log_classes": classes.log_chances(Ragged(rows.offsets, units)),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_structs),
        }

    sum_fields = "n_tokens long, n_common long, log_counts double, log_classes double"
    rare_type = "array<struct<word string, position int, before short, shown short, after short>>"
    return map_texts(
        texts,
        score_chunk,
        f"doc_id long, {sum_fields}, rare {rare_type}",
        LARGE_CHUNK_BYTES,
    )
