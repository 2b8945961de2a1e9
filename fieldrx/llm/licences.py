"""Detect licences that documents mention or quote, even when the licence text has been edited.

All templates are compiled into one suffix automaton. A single pass over a document finds the
longest match at every word. Long matches that appear in order in both the document and a template
are then chained into a span, whose coverage is the fraction of the template they match.
No shuffle is required.
"""

import re
from array import array
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.batches import annotate, broadcast_and_build
from fieldrx.llm.hashing import iter_word_blocks
from fieldrx.llm.licence_texts import NAMES, TEMPLATES
from fieldrx.llm.suffix_automaton import Match, SuffixAutomaton

MIN_MATCH_WORDS = 4
MAX_GAP_WORDS = 12
MIN_COVERAGE = 0.5

# Shorter spans must match a whole template, so that "CC BY" is not reported as "CC BY-NC".
MIN_PARTIAL_WORDS = 16

# Capped because the templates are broadcast and every worker builds the automaton.
MAX_TEMPLATE_BYTES = 2**21

_WORD_BYTES = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())
_SCAN_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, start: long>>,
    spans array<struct<
        label: string, start: long, end: long, template_start: long, template_end: long,
        coverage: double
    >>
"""


class MatchChain(NamedTuple):
    """A chain of matches against one template. ``covered`` is the number of words matched."""

    covered: int
    template: int
    start: int
    end: int
    template_start: int
    template_end: int


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Mapping[str, str] = NAMES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``mentions`` and ``spans``, ``labels`` and ``score``.

    Words are runs of ASCII alphanumerics and non-ASCII characters, ASCII case-insensitive and
    indexed from 0. A mention is any occurrence of a phrase in ``names``. A span covers at least
    ``min_coverage`` of one of the ``templates``, given as (label, text) pairs. When spans overlap,
    the one with more matched words is kept. Ties are broken by shared words outside the matches
    (such as a version number between two edits), then by higher coverage, then by template order.
    ``score`` is the highest span coverage, or 0 if there are no spans.

    Null or empty text has no words or matches, and long text is never truncated. Each input row
    produces one output row, including duplicates and null ids. Other columns are ignored.
    """
    patterns = [*((label, phrase) for phrase, label in names.items()), *templates]
    if sum(len(text.encode()) for _, text in patterns) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
        )
    get_scanner = broadcast_and_build(
        docs.sparkSession, LicenceScanner, patterns, len(names), min_coverage
    )
    scanned = annotate(docs, lambda texts: map(get_scanner().scan, texts), _SCAN_SCHEMA)
    labels = F.sort_array(F.array_union("mentions.label", "spans.label"))
    score = F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    return scanned.withColumns({"labels": labels, "score": score})


class LicenceScanner:
    """Scans one text at a time for labelled ``patterns``; the first ``names`` are licence names."""

    def __init__(
        self, patterns: Sequence[tuple[str, str]], names: int, min_coverage: float
    ) -> None:
        tokenised = [
            text.encode().translate(_WORD_BYTES).split() for _, text in patterns
        ]
        self.automaton = SuffixAutomaton(tokenised)
        self.sizes = list(map(len, tokenised))
        self.labels = [label for label, _ in patterns]
        self.names = names
        self.min_coverage = min_coverage
        self.numbers = {
            word: word_id for word_id, word in enumerate(set().union(*tokenised))
        }
        self.numbered = [
            list(map(self.numbers.get, template)) for template in tokenised
        ]

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        word_counts, mentions = [], []

        def iter_words() -> Iterator[bytes]:
            for block in map(
                bytes.split, iter_word_blocks(text.translate(_WORD_BYTES))
            ):
                word_counts.append(len(block))
                yield from block

        def iter_template_matches() -> Iterator[Match]:
            for match in self.automaton.matches(iter_words(), MIN_MATCH_WORDS):
                if match.template >= self.names:
                    yield match
                elif match.length == self.sizes[match.template]:
                    mentions.append(
                        (self.labels[match.template], match.end - match.length)
                    )

        chains = list(filter(self._is_enough, chain_matches(iter_template_matches())))
        return (
            sum(word_counts),
            mentions,
            self._best_spans(text, chains) if chains else [],
        )

    def _is_enough(self, chain: MatchChain) -> bool:
        size = self.sizes[chain.template]
        return chain.covered >= max(
            self.min_coverage * size, min(MIN_PARTIAL_WORDS, size)
        )

    def _best_spans(self, text: bytes, chains: list[MatchChain]) -> list[tuple]:
        word_ids = array("i")
        for block in iter_word_blocks(text.translate(_WORD_BYTES)):
            word_ids.extend(map(self.numbers.get, block.split(), repeat(-1)))

        def sort_key(chain: MatchChain) -> tuple:
            template_word_ids = self.numbered[chain.template][
                chain.template_start : chain.template_end
            ]
            shared = Counter(word_ids[chain.start : chain.end]) & Counter(
                template_word_ids
            )
            return -chain.covered, -shared.total(), self.sizes[chain.template], *chain

        span_mask, spans = bytearray(len(word_ids)), []
        for covered, template, start, end, *template_bounds in sorted(
            chains, key=sort_key
        ):
            if span_mask.find(1, start, end) < 0:
                span_mask[start:end] = b"\1" * (end - start)
                coverage = covered / self.sizes[template]
                spans.append(
                    (self.labels[template], start, end, *template_bounds, coverage)
                )
        return sorted(spans, key=lambda span: span[1])


def chain_matches(
    matches: Iterable[Match], max_gap: int = MAX_GAP_WORDS
) -> Iterator[MatchChain]:
    """Yield the highest-coverage chain ending at each match. ``matches`` must be sorted by end.

    A match extends a chain if it advances in both the text and the template, skipping at most
    ``max_gap`` words in either. Words that overlap the chain are counted once.
    """
    active_chains: dict[int, deque[MatchChain]] = defaultdict(deque)
    for end, length, template, template_end in matches:
        start = end - length
        template_start = template_end - length
        chains = active_chains[template]
        while chains and chains[0].end < start - max_gap:
            chains.popleft()
        best = MatchChain(length, template, start, end, template_start, template_end)
        for chain in chains:
            gain = min(length, end - chain.end, template_end - chain.template_end)
            can_extend = gain > 0 and template_start - chain.template_end <= max_gap
            if can_extend and (covered := chain.covered + gain) > best.covered:
                best = chain._replace(
                    covered=covered, end=end, template_end=template_end
                )
        chains.append(best)
        yield best
