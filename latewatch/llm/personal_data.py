"""Detect personal data (PII) by pattern bootstrapping (Brin 1998; Agichtein and Gravano 2000, "Snowball").

Fixed rules detect the seeds: email addresses, IP addresses, card numbers and phone numbers. The words next to a seed
become context patterns, such as ``call me on <number>``. Patterns and the values they match form a bipartite graph
over which confidence is propagated: a pattern is scored from its values, and a value takes the score of its best
pattern. Values matched by a high-confidence pattern also count as personal data, and provide evidence for further
patterns in the next round.

The graph and its scores remain DataFrames throughout, and all counts cover the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from latewatch.llm.batches import map_texts, sanitize_text
from latewatch.llm.columns import let
from latewatch.llm.identifiers import KINDS, PREFILTER_PATTERN, find_mentions
from latewatch.operators.bloom import KeyBloomFilter
from latewatch.operators.joins import lookup_join
from latewatch.operators.skew import HotKeys
from latewatch.session import materialize

_CONTEXT_WORDS = (1, 2, 3)
_CONTEXT_CHARS = 80
# Penalty applied to a pattern for each value that a rule could have recognised but did not. For kinds without a rule,
# only the seeds can be known, so other values carry no penalty.
_UNKNOWN_WEIGHT = 0.25

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "end": pa.int64()}
        | dict.fromkeys(("shape", "kind", "value", "before", "after"), pa.string())
    )
)


class Findings(NamedTuple):
    """Personal data spans and context patterns detected in a corpus.

    ``spans`` has one row per input row: ``doc_id`` and ``spans``, each with ``kind``, ``start``, ``end`` (code points,
    end exclusive) and ``by_rule``, ordered by kind and then by start. ``patterns`` has each accepted ``pattern``
    with its ``kind``, ``confidence`` and ``support``, the number of known values it matches.
    """

    spans: DataFrame
    patterns: DataFrame


@dataclass(frozen=True)
class PersonalDataFinder:
    """Detect personal data using fixed rules and bootstrapped context patterns.

    A pattern is accepted once it matches ``min_support`` distinct known values and reaches ``min_confidence``. Its
    confidence is the fraction of its n-gram's occurrences that are adjacent to any candidate, times the weighted
    fraction of its distinct values that are known. This prevents common words and heavily duplicated documents from
    producing patterns.

    Null or empty text has no spans. Every row gets its own result, even with a null or duplicate id, and empty input
    returns no rows. Ties between kinds with equal evidence resolve to the alphabetically last kind.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    max_rounds: int = 5

    def find(self, docs: DataFrame, seeds: DataFrame | None = None) -> Findings:
        """Scan the full text of each document. ``seeds`` adds ``value`` and ``kind`` pairs that no rule covers."""
        mentions = map_texts(
            _extract_mentions, "text", from_arrow_type(_MENTIONS_TYPE).simpleString()
        )
        scanned = docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            mentions.alias("mentions"),
        )
        scanned = materialize(scanned, "mentions")
        mentions = scanned.select("row", F.inline("mentions"))

        known = mentions.select("value", "kind")
        known = (
            known
            if seeds is None
            else known.union(seeds.select(F.lower("value"), "kind"))
        )
        known = (
            known.dropna()
            .groupBy("value")
            .agg(F.max("kind").alias("kind"), F.lit(1.0).alias("confidence"))
        )
        known, patterns = self._bootstrap(self._graph(mentions, docs), known)

        candidates = mentions.where("kind IS NULL").select(
            "row", "start", "end", "value"
        )
        learned = lookup_join(
            candidates, known, "value", how="inner", hot=HotKeys(candidates)
        )
        learned = learned.groupBy("row").agg(
            F.collect_list(F.struct("kind", "start", "end")).alias("learned")
        )
        spans = F.concat(
            _ranked_spans(
                F.filter("mentions", lambda mention: mention.kind.isNotNull()),
                by_rule=True,
            ),
            _ranked_spans(F.coalesce("learned", F.array()), by_rule=False),
        )
        sorted_spans = F.transform(
            F.sort_array(spans), lambda span: span.dropFields("rank")
        )
        return Findings(
            scanned.join(learned, "row", "left").select(
                "doc_id", sorted_spans.alias("spans")
            ),
            patterns,
        )

    def _graph(self, mentions: DataFrame, docs: DataFrame) -> DataFrame:
        """Build the edge list: one row per ``pattern`` and matched ``value``, with the pattern's ``selectivity``."""
        tokenized = mentions.select(
            "value",
            "shape",
            *(_split_words(F.col(side)).alias(side) for side in ("before", "after")),
        )
        contexts = [
            _context_pattern(side, width)
            for side in ("before", "after")
            for width in _CONTEXT_WORDS
        ]
        edges = tokenized.select("value", F.inline(F.array_compact(F.array(*contexts))))
        edges = materialize(
            edges.groupBy("pattern", "gram", "side", "value").count(), "pattern-edges"
        )

        totals = F.count("*").alias("values"), F.sum("count").alias("uses")
        patterns = edges.groupBy("pattern", "gram", "side").agg(*totals)
        supported = F.collect_list(
            F.when(F.col("values") >= self.min_support, F.col("pattern"))
        ).alias("patterns")
        contexts = patterns.groupBy("gram", "side").agg(
            supported, F.sum("uses").alias("uses")
        )
        contexts = materialize(contexts.where("size(patterns) > 0"), "pattern-contexts")

        ngrams = KeyBloomFilter(contexts.select("gram")).possible(
            _word_ngram_hashes(docs)
        )
        selectivity = contexts.join(
            ngrams.groupBy("gram").count(), "gram", "left"
        ).select(
            F.explode("patterns").alias("pattern"),
            F.expr("uses / greatest(uses, count) AS selectivity"),
        )
        selectivity = selectivity.where(F.col("selectivity") >= self.min_confidence)
        graph = lookup_join(
            edges.select("pattern", "value"),
            selectivity,
            "pattern",
            how="inner",
            hot=HotKeys(edges),
        )
        return materialize(graph, "pattern-graph")

    def _bootstrap(
        self, graph: DataFrame, seeds: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Alternately score patterns and values until no value is added. Return the known values and the patterns."""
        hot_keys = HotKeys(graph)
        known = seeds
        discovered_count = 0
        for _ in range(self.max_rounds):
            matched = lookup_join(
                graph,
                self._patterns(graph, known, hot_keys),
                "pattern",
                how="inner",
                hot=hot_keys,
            )
            best = matched.groupBy("value").agg(
                F.max(F.struct("confidence", "kind")).alias("best")
            )
            discovered = materialize(
                best.select("value", "best.*").join(seeds, "value", "left_anti"),
                "discovered",
            )
            known = seeds.unionByName(discovered)
            prev_count = discovered_count
            discovered_count = discovered.count()
            if discovered_count == prev_count:
                break
        return known, self._patterns(graph, known, hot_keys)

    def _patterns(
        self, graph: DataFrame, known: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        by_kind = lookup_join(graph, known, "value", hot=hot_keys).groupBy(
            "pattern", "selectivity", "kind"
        )
        by_kind = by_kind.agg(
            F.expr("count(*) AS values"), F.expr("sum(confidence) AS evidence")
        )
        kind = F.expr("max_by(kind, struct(evidence, kind))")
        penalty = (
            F.when(
                kind.isin(*KINDS),
                _UNKNOWN_WEIGHT * (F.sum("values") - F.sum("evidence")),
            ).otherwise(0)
            + 1
        )
        scored = by_kind.groupBy("pattern").agg(
            kind.alias("kind"),
            F.round(
                F.max("selectivity")
                * F.sum("evidence")
                / (F.sum("evidence") + penalty),
                9,
            ).alias("confidence"),
            F.expr("sum(values) FILTER (WHERE evidence > 0) AS support"),
        )
        return scored.where(
            (F.col("confidence") >= self.min_confidence)
            & (F.col("support") >= self.min_support)
        )


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged into a single mask."""
    sorted_spans = F.sort_array(
        F.transform(spans, lambda span: F.struct(span.start, span.end, span.kind))
    )

    def mask(full_text: Column) -> Column:
        def apply_span(acc: Column, span: Column) -> Column:
            prefix = F.substring(full_text, acc.end + 1, span.start - acc.end)
            segment = F.when(
                span.start >= acc.end,
                F.format_string("%s[%s]", prefix, F.upper(span.kind)),
            ).otherwise("")
            return F.struct(
                F.concat(acc.text, segment).alias("text"),
                F.greatest(acc.end, span.end).alias("end"),
            )

        initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
        typed = sorted_spans.cast("array<struct<start: long, end: long, kind: string>>")
        return F.aggregate(
            typed,
            initial,
            apply_span,
            lambda acc: F.concat(acc.text, F.substr(full_text, acc.end + 1)),
        )

    return let(sanitize_text(text), mask)


def _extract_mentions(texts: pa.Array) -> pa.Array:
    def extract_with_context(text: str) -> list[tuple]:
        return [
            (
                start,
                end,
                *rest,
                text[start:end].lower(),
                text[max(0, start - window) : start],
                text[end : end + window],
            )
            for start, end, *rest in find_mentions(text)
        ]

    window = _CONTEXT_CHARS
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, ""
    )
    return pa.array(
        [
            extract_with_context(text) if text else []
            for text in prefiltered.to_pylist()
        ],
        _MENTIONS_TYPE,
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"\P{L}++"), "")


def _context_pattern(side: str, width: int) -> Column:
    """Build the pattern and n-gram hash for the ``width`` words on one side of a mention."""
    words = F.slice(side, -width if side == "before" else 1, width)
    placeholder = F.format_string("<%s>", "shape")
    pattern = (
        F.concat_ws(" ", words, placeholder)
        if side == "before"
        else F.concat_ws(" ", placeholder, words)
    )
    context = F.struct(
        pattern.alias("pattern"),
        F.xxhash64(words).alias("gram"),
        F.lit(side).alias("side"),
    )
    return F.when(F.size(side) >= width, context)


def _word_ngram_hashes(docs: DataFrame) -> DataFrame:
    """Hash every word n-gram in the corpus for each context width."""
    words = docs.select(_split_words(sanitize_text("text")).alias("words"))
    positions = words.select(
        "words", F.explode_outer(F.sequence(F.lit(0), F.size("words"))).alias("place")
    )
    word_cols = [
        F.get("words", F.col("place") + offset) for offset in range(max(_CONTEXT_WORDS))
    ]
    ngrams = [
        F.when(word_cols[width - 1].isNotNull(), F.xxhash64(*word_cols[:width]))
        for width in _CONTEXT_WORDS
    ]
    return positions.select(F.stack(F.lit(len(ngrams)), *ngrams).alias("gram"))


def _ranked_spans(mentions: Column, by_rule: bool) -> Column:
    def to_ranked_span(mention: Column) -> Column:
        rank = F.coalesce(
            F.nullifzero(F.array_position(F.lit(list(KINDS)), mention.kind)),
            F.lit(len(KINDS) + 1),
        )
        fields = (mention[name].alias(name) for name in ("kind", "start", "end"))
        return F.struct(rank.alias("rank"), *fields, F.lit(by_rule).alias("by_rule"))

    return F.transform(mentions, to_ranked_span)
