"""Language identification using prediction by partial matching, PPM (Cleary and Witten, 1984).

Each language has a tree of byte contexts with counts of the bytes that follow them. A byte is
encoded in the longest context in which it was observed, after an escape from each longer one. The
escape count is the number of distinct bytes in the context (method C), and bytes that a longer
context would have encoded are excluded. Counts are not updated during scoring, so a text's code
length is exact and independent of other texts. The language with the shortest code is predicted.

Nodes are never pruned. Trees too large to ship to tasks stay in a DataFrame: tasks then receive
the code lengths of the frequent n-grams, and the remaining n-grams are looked up with a join.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland.functions.columns import alias_columns
from hinterland.llm.corpus import (
    LARGE_CHUNK_BYTES,
    Batches,
    select_documents,
    map_texts,
    collect_most_frequent,
)
from hinterland.llm.ragged import Ragged, utf8_bytes
from hinterland.operators.joins import join_lookup, join_salted, with_group_aggregates
from hinterland.runtime import Measured, materialize

UNDETERMINED = "und"
MAX_ORDER = 6

# A node packs a byte and its context into one integer, with the byte in the lowest bits. Symbols
# are byte values plus one, so nodes of different depths never collide. One extra symbol marks the
# start of the text.
_SYMBOL_BITS = 9
_START_SYMBOL = 257
_SCORING_CHUNK_BYTES = LARGE_CHUNK_BYTES // 2
# An n-gram's cost terms are summed in fixed point, so summation order cannot affect ties.
_FIXED_POINT_SCALE = 1 << 44
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, bits double"


@dataclass(frozen=True)
class ContextTree:
    """One language's sorted ``nodes`` and their ``counts``, with aggregates for its ``contexts``.

    ``excluded`` is the total count, in the parent context, of the bytes observed in a context.
    """

    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    excluded: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, counts: np.ndarray) -> "ContextTree":
        contexts, starts, escapes = np.unique(
            nodes >> _SYMBOL_BITS, return_index=True, return_counts=True
        )
        masks = np.array(
            [_symbol_mask(num_symbols) for num_symbols in range(MAX_ORDER + 1)]
        )
        suffixes = nodes & masks[np.searchsorted(masks, nodes) - 1]
        suffix_counts = np.where(
            suffixes > 0, counts[np.searchsorted(nodes, suffixes)], 0
        )
        totals = np.add.reduceat(counts, starts)
        excluded = np.add.reduceat(suffix_counts, starts)
        return cls(nodes, counts, contexts, totals, escapes, excluded)

    def bits(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the ``order`` symbols before it."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for num_symbols in range(order + 1, 0, -1):
            nodes = ngrams[pending] & _symbol_mask(num_symbols)
            context_indices, has_context = _search_sorted(
                self.contexts, nodes >> _SYMBOL_BITS
            )
            node_indices, has_node = _search_sorted(self.nodes, nodes)
            count = np.where(
                has_node, self.counts[node_indices], self.escapes[context_indices]
            )[has_context]
            active = pending[has_context]
            context_indices = context_indices[has_context]
            denominator = (
                self.totals[context_indices]
                - excluded[active]
                + self.escapes[context_indices]
            )
            bits[active] += np.log2(denominator / count)
            excluded[active] = self.excluded[context_indices]
            pending = pending[~has_node]
        bits[pending] += np.log2(256 - self.escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """All ``nodes`` of the ``languages``, plus in-memory ``trees`` of the most frequent nodes."""

    order: int
    languages: tuple[str, ...]
    nodes: Measured
    trees: Mapping[str, ContextTree]

    @property
    def carried_nodes(self) -> int:
        return sum(len(tree.nodes) for tree in self.trees.values())


def fit_language_model(
    docs: DataFrame, order: int = 3, max_nodes: int = 4_000_000
) -> LanguageModel:
    """Count contexts of up to ``order`` bytes in all documents whose ``lang`` is not null.

    ``max_nodes`` limits the nodes shipped to tasks, which affects the query plan for scoring but
    not its result. Duplicate rows are counted once per occurrence.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_ngrams(chunk: pa.RecordBatch) -> dict:
        languages = chunk["lang"].unique()
        texts_by_lang = (
            chunk["text"].filter(pc.equal(chunk["lang"], lang)) for lang in languages
        )
        ngrams, counts = zip(
            *(
                np.unique_counts(_extract_ngrams(texts, order).values)
                for texts in texts_by_lang
            )
        )
        lang_indices = np.repeat(
            np.arange(len(languages)), [len(lang_ngrams) for lang_ngrams in ngrams]
        )
        columns = {"gram": np.hstack(ngrams), "count": np.hstack(counts)}
        return {"lang": languages.take(lang_indices), **columns}

    training_docs = select_documents(docs, F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    suffixes = F.array(*_ngram_suffixes(order))
    nodes = materialize(
        map_texts(
            training_docs,
            count_ngrams,
            "lang string, gram long, count long",
            LARGE_CHUNK_BYTES,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", F.explode(suffixes).alias("node"), "count")
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )
    # A node's suffix is at least as frequent and numerically smaller, so it is always retained too.
    top_nodes = collect_most_frequent(nodes.frame, max_nodes, "node", "lang").sort_by(
        "node"
    )
    trees = {}
    for lang in sorted(top_nodes["lang"].unique().to_pylist()):
        lang_nodes = top_nodes.filter(pc.equal(top_nodes["lang"], lang))
        trees[lang] = ContextTree.of(
            lang_nodes["node"].to_numpy(), lang_nodes["count"].to_numpy()
        )
    languages = list(trees)
    if len(top_nodes) < nodes.rows:
        languages = sorted(
            row.lang for row in nodes.frame.select("lang").distinct().collect()
        )
    return LanguageModel(order, tuple(languages), nodes, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with ``lang_pred``, its posterior probability ``score``, and ``bits``.

    Texts that are null or contain no letters get ``und`` with score 0 and null bits, as do all
    texts if the model has no languages. Ties go to the language that sorts first. Duplicate rows
    are preserved; rows with a null id and extra columns, including ``lang``, are ignored.
    """
    if model.carried_nodes < model.nodes.rows:
        return _identify_by_joins(select_documents(docs), model)
    order = model.order
    languages = model.languages
    trees = model.trees

    def predict_chunk(chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"]
        bits = (
            _compute_code_lengths(texts, trees, order)
            if trees
            else np.zeros((1, len(texts)))
        )
        return _predict_languages(chunk["doc_id"], _has_letter(texts), bits, languages)

    return map_texts(
        select_documents(docs), predict_chunk, _PREDICTION_SCHEMA, _SCORING_CHUNK_BYTES
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _predict_languages(
    doc_ids: pa.Array, has_letter: pa.Array, bits: np.ndarray, languages: tuple
) -> dict:
    labels = pa.array([*languages, UNDETERMINED])
    min_bits = bits.min(axis=0)
    has_prediction = np.asarray(has_letter) & bool(languages)
    return {
        "doc_id": doc_ids,
        "lang_pred": labels.take(
            np.where(has_prediction, bits.argmin(axis=0), len(labels) - 1)
        ),
        "score": has_prediction / np.exp2(min_bits - bits).sum(axis=0),
        "bits": pa.array(min_bits, mask=~has_prediction),
    }


def _compute_code_lengths(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> np.ndarray:
    """Return the bits per language and text, looking up each distinct n-gram once per batch."""
    ngrams = _extract_ngrams(texts, order)
    encoded = pa.array(ngrams.values).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return np.array(
        [
            ngrams.sums(tree.bits(unique_ngrams, order).take(indices))
            for tree in trees.values()
        ]
    )


def _identify_by_joins(texts: DataFrame, model: LanguageModel) -> DataFrame:
    order = model.order
    languages = model.languages
    num_languages = len(model.languages)
    cost_terms = materialize(_compute_cost_terms(model.nodes, order), columnar=True)
    frequent_df = texts.sparkSession.createDataFrame(
        pa.table({"gram": _collect_frequent_ngrams(model)})
    )
    frequent_table = (
        _compute_ngram_bits(frequent_df, cost_terms, model).toArrow().sort_by("gram")
    )
    frequent_ngrams = frequent_table["gram"].to_numpy()
    frequent_bits = (
        pc.list_flatten(frequent_table["bits"]).to_numpy().reshape(-1, num_languages).T
    )

    def score_frequent_ngrams(chunk: pa.RecordBatch) -> dict:
        ngrams = _extract_ngrams(chunk["text"], order)
        positions, is_frequent = _search_sorted(frequent_ngrams, ngrams.values)
        bits = np.array(
            [
                ngrams.sums(lang_bits[positions] * is_frequent)
                for lang_bits in frequent_bits
            ]
        )
        rare_indices = np.flatnonzero(~is_frequent)
        return {
            "doc_id": chunk["doc_id"],
            "has_letter": _has_letter(chunk["text"]),
            "bits": pa.ListArray.from_arrays(
                np.arange(len(ngrams) + 1) * num_languages, bits.T.ravel()
            ),
            "rare": pa.ListArray.from_arrays(
                rare_indices.searchsorted(ngrams.offsets), ngrams.values[rare_indices]
            ),
        }

    def predict_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            bits = batch["bits"].flatten().to_numpy().reshape(-1, num_languages).T
            yield pa.record_batch(
                _predict_languages(
                    batch["doc_id"], batch["has_letter"], bits, languages
                )
            )

    schema = "doc_id long, has_letter boolean, bits array<double>, rare array<long>"
    partial_scores = map_texts(
        texts, score_frequent_ngrams, schema, _SCORING_CHUNK_BYTES
    )
    with_row_ids = partial_scores.withColumn("row", F.monotonically_increasing_id())
    materialized = materialize(with_row_ids, columnar=True).frame
    rare_df = materialized.select("row", F.explode("rare").alias("gram"))
    rare_bits = materialize(
        _compute_ngram_bits(rare_df.select("gram").distinct(), cost_terms, model),
        columnar=True,
    )
    bit_sums = F.array(*(F.sum(F.col("bits")[i]) for i in range(num_languages)))
    rare_totals = (
        join_salted(rare_df, rare_bits, ["gram"])
        .groupBy("row")
        .agg(bit_sums.alias("rest"))
    )
    total_expr = "coalesce(zip_with(bits, rest, (a, b) -> a + b), bits) AS bits"
    scored = materialized.join(rare_totals, "row", "left").selectExpr(
        "doc_id", "has_letter", total_expr
    )
    return scored.mapInArrow(predict_batches, _PREDICTION_SCHEMA)


def _collect_frequent_ngrams(model: LanguageModel) -> np.ndarray:
    """Return the most frequent n-grams that fit the trees' size budget, plus the sentinel 0."""
    nodes, counts = (
        np.concatenate([[0], *(getattr(tree, name) for tree in model.trees.values())])
        for name in ("nodes", "counts")
    )
    ranked = nodes[np.argsort(-counts, kind="stable")]
    ngrams = pa.array(ranked[ranked > _symbol_mask(model.order)]).unique().to_numpy()
    return np.append(ngrams[: model.carried_nodes // len(model.languages)], 0)


def _compute_cost_terms(nodes: Measured, order: int) -> DataFrame:
    """Compute the fixed-point cost (``steps``) each node and context adds to a matching n-gram.

    A context adds its escape cost. A node cancels that cost and replaces the code length of its
    next shorter suffix with its own. ``key`` is the node, or the negated context.
    """
    node = F.col("node")
    context_keys = ["lang", "context"]
    masks = map(_symbol_mask, range(order, -1, -1))
    suffix = F.coalesce(*(F.when(node > mask, node.bitwiseAND(mask)) for mask in masks))
    key_columns = {"context": F.shiftright(node, _SYMBOL_BITS), "shorter": suffix}
    aggregates = {"whole": F.sum(F.col("count") + 1), "escapes": F.count("*")}
    keyed = nodes.derive(nodes.frame.withColumns(key_columns))
    with_totals = materialize(with_group_aggregates(keyed, context_keys, **aggregates))

    suffix_counts = with_totals.frame.select(
        "lang", *alias_columns(shorter="node", above="count", whole_above="whole")
    )
    joined = materialize(
        join_lookup(
            with_totals, with_totals.derive(suffix_counts), ["lang", "shorter"], "left"
        )
    )
    escape_cost = (
        "log2(whole / escapes * coalesce(1 - excluded / whole_above, 256 - escapes))"
    )
    node_cost = (
        f"log2(whole / count) - {escape_cost} - coalesce(log2(whole_above / above), 0)"
    )
    return (
        with_group_aggregates(joined, context_keys, excluded=F.sum("above"))
        .selectExpr(
            "lang",
            f"stack(2, node, {node_cost}, -context, {escape_cost}) AS (key, bits)",
        )
        .selectExpr(
            "lang", "key", f"bigint(rint(bits * {_FIXED_POINT_SCALE})) AS steps"
        )
        .distinct()
    )


def _compute_ngram_bits(
    ngrams: DataFrame, cost_terms: Measured, model: LanguageModel
) -> DataFrame:
    """Compute the code length (``bits``) of the last byte of each ``gram`` in every language."""
    nodes = _ngram_suffixes(model.order)
    keys = F.array(*nodes, *(-F.shiftright(node, _SYMBOL_BITS) for node in nodes))
    keyed = ngrams.select("gram", F.explode(keys).alias("key"))
    lang_costs = (
        F.sum(F.when(F.col("lang") == lang, F.col("steps"))) for lang in model.languages
    )
    return (
        join_lookup(keyed, cost_terms, ["key"], fan_out=len(model.languages))
        .groupBy("gram")
        .agg(F.array(*(cost / _FIXED_POINT_SCALE for cost in lang_costs)).alias("bits"))
    )


def _ngram_suffixes(order: int) -> list[Column]:
    return [F.col("gram").bitwiseAND(_symbol_mask(n + 1)) for n in range(order + 1)]


def _symbol_mask(num_symbols: int) -> int:
    return (1 << _SYMBOL_BITS * num_symbols) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return the packed n-gram, or deepest node, that ends at each byte."""
    data = utf8_bytes(texts)
    symbols = Ragged(data.offsets, data.values.astype(np.int16) + 1)
    ngrams = symbols.values.astype(np.int64)
    for lag in range(1, order + 1):
        symbols = symbols.previous(_START_SYMBOL)
        ngrams |= np.left_shift(symbols.values, _SYMBOL_BITS * lag, dtype=np.int64)
    return Ragged(data.offsets, ngrams)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys
