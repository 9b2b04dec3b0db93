"""Count tokens in the best unigram segmentation (Kudo, 2018) without materialising them.

Each text is split into *pre-tokens* at boundaries that no vocabulary piece can span. Each task
builds a trie of its distinct pre-tokens. A node's forward score depends only on its ancestors, so
it is computed once for all pre-tokens with that prefix, and each terminal node holds the token
count of its pre-token. No shuffle is required.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.llm.arrays import lengths_to_offsets, run_starts, segment_sums
from tallyhouse.llm.batches import Batches, map_texts
from tallyhouse.operators.frames import project

MAX_PIECES = 1 << 20

# SentencePiece's space marker, and its unknown-token penalty relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_COUNTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_pretokens": pa.int64(), "n_tokens": pa.int64()}
)


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their scores, which are summed to score a segmentation.

    An out-of-vocabulary character counts as one token per UTF-8 byte with ``byte_fallback``, and
    as a single token otherwise.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model.

        BPE models store integer ranks instead of unigram log probabilities. Their pieces are
        assigned Zipf probabilities, which closely approximates the BPE token counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        normal_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        if all(score.is_integer() for score in scores.values()):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = dict(
                zip(
                    scores,
                    np.log(zipf_weights / zipf_weights.sum()).tolist(),
                    strict=True,
                )
            )
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, trie_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens`` and ``n_tokens`` for each row.

    Each text is prefixed with a space but not otherwise normalised. Among equally scored
    segmentations, the one with the fewest tokens is used. One trie is built per roughly
    ``trie_bytes`` of text. The vocabulary is broadcast and limited to :data:`MAX_PIECES` pieces.

    Null and empty texts have no tokens. Counts depend only on the text, so null or duplicate IDs
    have no effect. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < len(vocabulary.scores) <= MAX_PIECES:
        raise ValueError(f"A vocabulary must have from 1 to {MAX_PIECES} pieces")
    tables = documents.sparkSession.sparkContext.broadcast(vars(_Pieces.of(vocabulary)))
    prefixed_text = expr(f"' ' || replace(nullif(text, ''), '{_SPACE_MARKER}', ' ')")
    texts = project(documents, doc_id=col("doc_id").cast("long"), text=prefixed_text)
    return map_texts(
        texts, partial(_count_batch_tokens, tables), _COUNTS_SCHEMA, trie_bytes
    )


@dataclass(frozen=True)
class _Pieces:
    """A vocabulary compiled into an automaton that matches pieces in reverse.

    State 0 is the initial state. ``moves[s]`` is the transition into state ``s + 1``, encoded as
    ``source_state * 256 + byte``. A *gain* is a score minus ``1j`` per token. NumPy orders complex
    numbers by real part first, so the maximum total gain has the best score and the fewest tokens.
    """

    moves: np.ndarray
    gains: np.ndarray
    unknown_gains: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Pieces":
        scores = {
            piece.replace(_SPACE_MARKER, " ").encode()[::-1]: score
            for piece, score in vocabulary.scores.items()
        }
        suffixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        states = sorted(suffixes, key=lambda suffix: (len(suffix), suffix))
        state_ids = {suffix: state for state, suffix in enumerate(states)}
        transitions = np.array(
            [state_ids[suffix[:-1]] << 8 | suffix[-1] for suffix in states[1:]]
        )
        gains = np.array([scores.get(suffix, np.nan) for suffix in states]) - 1j

        is_lead_byte = np.arange(256) >> 6 != 0b10
        emits_token = is_lead_byte | vocabulary.byte_fallback
        unknown_gains = (
            is_lead_byte * (min(scores.values()) - _UNKNOWN_PENALTY) - 1j * emits_token
        )
        adjacent = np.zeros((256, 256), bool)
        for suffix in states:
            if len(suffix) > 1:
                adjacent[suffix[-1], suffix[-2]] = True
        return cls(transitions, gains, unknown_gains, adjacent)


@dataclass(frozen=True)
class _Trie:
    """A trie stored in breadth-first order from root node 0, with each string's terminal node."""

    parents: np.ndarray
    labels: np.ndarray
    depth_offsets: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: pa.LargeBinaryArray) -> "_Trie":
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)
        data = np.frombuffer(data, np.uint8)
        string_idx = pc.sort_indices(strings).to_numpy().view(np.int64)
        position = offsets[string_idx]
        node = np.zeros(len(string_idx), np.int64)
        parents = [[0]]
        labels = [data[:1]]
        terminals = np.empty_like(node)
        n_nodes = 1
        while len(string_idx):
            label = data[position]
            is_new_node = run_starts(node, label)
            parents.append(node[is_new_node])
            labels.append(label[is_new_node])
            terminals[string_idx] = node = n_nodes - 1 + np.cumsum(is_new_node)
            n_nodes = node[-1] + 1
            is_active = position + 1 < offsets[string_idx + 1]
            string_idx = string_idx[is_active]
            position = position[is_active] + 1
            node = node[is_active]
        depth_offsets = lengths_to_offsets([len(level) for level in parents])
        return cls(
            np.concatenate(parents),
            np.concatenate(labels),
            depth_offsets[1:],
            terminals,
        )

    def token_counts(self, pieces: _Pieces) -> np.ndarray:
        """Count the tokens in each string with a Viterbi forward pass over the trie."""
        node, source, gain = self._lattice(pieces)
        offsets = np.searchsorted(node, np.arange(len(self.parents) + 1))
        forward = np.zeros(len(self.parents), complex)
        for start, end in pairwise(self.depth_offsets.tolist()):
            arcs = slice(offsets[start], offsets[end])
            path_scores = forward[source[arcs]] + gain[arcs]
            forward[start:end] = np.maximum.reduceat(
                path_scores, offsets[start:end] - arcs.start
            )
        return -forward.imag[self.terminals].astype(np.int64)

    def _lattice(self, pieces: _Pieces) -> list[np.ndarray]:
        """Return all single-piece arcs from an ancestor to a node, sorted by target node."""
        node = source = np.arange(1, len(self.parents))
        arcs = [(node, self.parents[node], pieces.unknown_gains[self.labels[node]])]
        state = np.zeros_like(node)
        while len(node):
            transition = state << 8 | self.labels[source]
            state = np.minimum(
                np.searchsorted(pieces.moves, transition) + 1, len(pieces.moves)
            )
            source = self.parents[source]
            is_match = pieces.moves[state - 1] == transition
            is_piece = is_match & ~np.isnan(pieces.gains.real[state])
            arcs.append(
                (node[is_piece], source[is_piece], pieces.gains[state[is_piece]])
            )
            is_active = is_match & (source > 0)
            node = node[is_active]
            source = source[is_active]
            state = state[is_active]
        columns = [np.concatenate(column) for column in zip(*arcs, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


def _count_batch_tokens(tables: Broadcast, batch: pa.RecordBatch) -> Batches:
    pieces = _Pieces(**tables.value)
    texts = batch["text"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~pieces.adjacent[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    (boundaries,) = np.nonzero(is_boundary)

    counts = np.zeros(0, np.int64)
    if len(data):
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = pretokens.dictionary_encode()
        counts = _Trie.of(encoded.dictionary).token_counts(pieces)[
            encoded.indices.to_numpy()
        ]
    offsets = np.searchsorted(boundaries, text_offsets)
    columns = [batch["doc_id"], np.diff(offsets), segment_sums(counts, offsets)]
    yield pa.record_batch(columns, schema=_COUNTS_SCHEMA)
