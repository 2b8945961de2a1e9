"""Count tokens for a SentencePiece BPE model without materializing them.

Texts are split into fixed-size chunks, regardless of token boundaries. Each chunk is represented
as a state map from the transducer's entry state to its exit state and emitted token count. The
maps of all chunks are computed in parallel. Map composition is associative, so a prefix scan of
logarithmic depth gives the cumulative count at every chunk.

The same approach applies across tasks. A long text is distributed in segments, each task reduces
its segment to one map, and a second scan composes those maps. Only long texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldrx.llm.batches import annotate, broadcast_and_build
from fieldrx.llm.transducer import END_OF_TEXT, START, CountingTransducer
from fieldrx.storage import write_with_metrics

CHUNK_SYMBOLS = 128
SEGMENT_SYMBOLS = 2**16
SCAN_SYMBOLS = 2**19
SPACE = "▁"

_PROBE_TEXTS = [
    "  Two  spaces,\ta \ufb01 ligature, 1234 and \U0001f9ea\n",
    "uncharacteristically",
    " ",
]

# A state map as (head text, token count, pending text at exit or None). State ids differ between
# processes, so the exit state is serialized as its pending text.
SerializedMap = tuple[str, int, str | None]


def count_tokens(
    docs: DataFrame, model_path: str, segment_size: int = SEGMENT_SYMBOLS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, excluding BOS and EOS tokens.

    Each input row produces one output row, including duplicates and rows with a null id, so empty
    input gives empty output. Null text has no tokens, and other columns are ignored. Texts longer
    than ``segment_size`` are split into segments and counted across tasks.
    The model must use byte fallback and apply no normalization other than adding a leading space.
    """
    get_transducer = broadcast_and_build(
        docs.sparkSession, CountingTransducer, load_piece_scores(model_path)
    )

    def count_or_split(texts: list[bytes]) -> zip:
        decoded = [text.decode(errors="replace") for text in texts]
        short_texts = [text if len(text) <= segment_size else "" for text in decoded]
        segments = (
            _cut(f" {text}", segment_size) if len(text) > segment_size else []
            for text in decoded
        )
        return zip(
            map(len, texts), count_text_tokens(get_transducer(), short_texts), segments
        )

    def reduce_segments(texts: list[bytes]) -> list[SerializedMap]:
        return [compose_segment_map(get_transducer(), text.decode()) for text in texts]

    @F.udf("long", useArrow=True)
    def count_from_maps(maps: list) -> int:
        return count_segments(get_transducer(), [tuple(row)[1:] for row in maps])

    annotated_df = annotate(
        docs, count_or_split, "n_bytes long, whole long, segments array<string>"
    )
    annotated_df = annotated_df.withColumn("row", F.monotonically_increasing_id())
    annotated_df, _ = write_with_metrics(annotated_df, rows=F.count("*"))
    segments_df = annotated_df.select(
        "row", F.posexplode("segments").alias("place", "text")
    )
    repartitioned_df = segments_df.repartition("row", "place")
    map_schema = "head string, count long, exit string"
    maps_by_row = annotate(
        repartitioned_df, reduce_segments, map_schema, ["row", "place"]
    ).groupBy("row")
    sorted_maps = F.sort_array(
        F.collect_list(F.struct("place", "head", "count", "exit"))
    )
    totals_df = maps_by_row.agg(sorted_maps.alias("maps")).select(
        "row", count_from_maps("maps").alias("composed")
    )
    n_tokens = F.coalesce("composed", "whole").alias("n_tokens")
    return annotated_df.join(totals_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the scores of mergeable pieces. Raise ValueError if the model fails the probe counts."""
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in reserved_checks)
    ]
    scores = dict(zip(model.id_to_piece(ids), model.get_score(ids)))
    if count_text_tokens(CountingTransducer(scores), _PROBE_TEXTS) != [
        len(model.encode(p)) for p in _PROBE_TEXTS
    ]:
        raise ValueError(f"{model_path} is not a plain BPE model with byte fallback")
    return scores


def count_text_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_size: int = CHUNK_SYMBOLS
) -> list[int]:
    """Count tokens per text by scanning one delimited stream in batches of ``SCAN_SYMBOLS``."""
    delimited = [f" {text}\0" if text else "\0" for text in texts]
    stream = "".join(delimited)
    end_positions = np.cumsum([len(text) for text in delimited]) - 1
    totals, state, count = [], START, 0
    for offset in range(0, len(stream), SCAN_SYMBOLS):
        symbols = _to_code_points(stream[offset : offset + SCAN_SYMBOLS])
        ends = (
            end_positions[
                (end_positions >= offset) & (end_positions < offset + len(symbols))
            ]
            - offset
        )
        symbols[ends] = END_OF_TEXT
        boundaries = np.union1d(
            np.arange(0, len(symbols), chunk_size), [*(ends + 1), len(symbols)]
        )

        state = transducer.make_room(state)
        maps = (
            StateMaps.of_chunks(transducer, symbols, boundaries)
            .entered_in(state)
            .scanned()
        )
        totals += (count + maps.count[boundaries.searchsorted(ends + 1)]).tolist()
        state = int(maps.exit[-1])
        count = count + int(maps.count[-1])
    return np.diff(totals, prepend=0).tolist()


def compose_segment_map(transducer: CountingTransducer, text: str) -> SerializedMap:
    """Compose the state maps of a segment's chunks into one serialized map."""
    transducer.make_room(START)
    boundaries = np.append(np.arange(0, len(text), CHUNK_SYMBOLS), len(text))
    maps = StateMaps.of_chunks(transducer, _to_code_points(text), boundaries).scanned()
    pending = transducer.pending[maps.exit[-1]] if maps.exit[-1] >= 0 else None
    return text[: maps.head_end[-1]], int(maps.count[-1]), pending


def count_segments(
    transducer: CountingTransducer, segment_maps: Sequence[SerializedMap]
) -> int:
    """Return a text's token count from its ordered segment maps."""
    heads, counts, pending = zip(*segment_maps, ("\0", 0, None))
    symbols = _to_code_points("".join(heads))
    boundaries = np.cumsum([0, *map(len, heads)])
    symbols[-1] = END_OF_TEXT
    exits = np.array(
        [-1 if text is None else transducer.state(text) for text in pending]
    )
    maps = StateMaps(
        transducer, symbols, boundaries[:-1], boundaries[1:], np.array(counts), exits
    )
    return int(maps.entered_in(START).scanned().count[-1])


@dataclass
class StateMaps:
    """State maps for consecutive spans of ``symbols``, stored as parallel arrays.

    After its first reset, a span no longer depends on its entry state. Its map is therefore fully
    defined by the head (the prefix before that reset) and the ``count`` and ``exit`` state of the
    remainder. If a span has no reset, the head covers the whole span and its exit is -1.
    """

    transducer: CountingTransducer
    symbols: np.ndarray
    head_start: np.ndarray
    head_end: np.ndarray
    count: np.ndarray
    exit: np.ndarray

    @classmethod
    def of_chunks(
        cls, transducer: CountingTransducer, symbols: np.ndarray, boundaries: np.ndarray
    ) -> StateMaps:
        """Build a state map for each chunk between consecutive ``boundaries``."""
        starts, ends = boundaries[:-1], boundaries[1:]
        resets = np.append(transducer.resets(symbols), len(symbols))
        head_ends = np.minimum(resets[resets.searchsorted(starts)], ends)
        exits, counts = transducer.run(
            np.full(len(starts), START), symbols, head_ends, ends
        )
        exits[head_ends == ends] = -1
        return cls(transducer, symbols, starts.copy(), head_ends, counts, exits)

    def entered_in(self, state: int) -> StateMaps:
        """Return these maps with a constant map prepended that sets the entry state to ``state``."""
        columns = (self.head_start, self.head_end, self.count, self.exit)
        return StateMaps(
            self.transducer, self.symbols, *map(np.append, (0, 0, 0, state), columns)
        )

    def scanned(self) -> StateMaps:
        """Compose each map with all earlier maps in place, using a Brent-Kung prefix scan."""
        size = len(self.exit)
        strides = [2**level for level in range((size - 1).bit_length())]
        sweeps = [(2 * s - 1, s) for s in strides] + [
            (3 * s - 1, s) for s in reversed(strides)
        ]
        for start, stride in sweeps:
            later = np.arange(start, size, 2 * stride)
            self._compose(later - stride, later)
        return self

    def _compose(self, earlier: np.ndarray, later: np.ndarray) -> None:
        has_exit = self.exit[earlier] >= 0
        left, right = earlier[has_exit], later[has_exit]
        states, emitted = self.transducer.run(
            self.exit[left], self.symbols, self.head_start[right], self.head_end[right]
        )
        has_reset = self.exit[right] >= 0
        emitted[has_reset] += self.transducer.step(states[has_reset], END_OF_TEXT)[1]
        self.count[right] += self.count[left] + emitted
        self.exit[right[~has_reset]] = states[~has_reset]
        self.head_end[right] = self.head_end[left]
        self.head_start[later] = self.head_start[earlier]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), "<u4").copy()


def _cut(text: str, size: int) -> list[str]:
    return [text[start : start + size] for start in range(0, len(text), size)]
