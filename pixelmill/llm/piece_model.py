"""Load a SentencePiece model as a piece table and pre-tokenise texts into words."""

import os
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_PIECES = 500_000
MAX_WORD_BYTES = 512
SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character as the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
INFINITE_RANK = 2**30
STAGES_SCHEMA = "ARRAY<STRUCT<n: INT, since: INT, hold: INT, until: INT>>"
PIECE_TABLE_SCHEMA = f"piece STRING, id INT, score DOUBLE, rank INT, head {STAGES_SCHEMA}, tail {STAGES_SCHEMA}"

_PieceType = ModelProto.SentencePiece


class PieceModel:
    """A unigram or BPE model with plain spaces for U+2581, small enough to serialise to tasks."""

    def __init__(self, model_bytes: bytes):
        proto = ModelProto.FromString(model_bytes)
        trainer_spec = proto.trainer_spec
        piece_types = {entry.type for entry in proto.pieces}
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or piece_types & {_PieceType.USER_DEFINED, _PieceType.UNUSED}
            or len(proto.pieces) > MAX_PIECES
        ):
            raise ValueError(
                f"expected a unigram or BPE model of at most {MAX_PIECES} pieces, with leading "
                "spaces and without user-defined or unused pieces"
            )
        pieces = _pieces(proto)
        self.content = model_bytes
        self.longest = max(map(len, pieces))
        self.unknown_id = trainer_spec.unk_id
        self.unknown_score = (
            min(score for _, score in pieces.values()) - UNKNOWN_PENALTY
        )
        self.byte_ids = [
            i for i, entry in enumerate(proto.pieces) if entry.type == _PieceType.BYTE
        ]
        spec = proto.normalizer_spec
        self._adds_space = spec.add_dummy_prefix
        self._rewrites = bool(
            spec.precompiled_charsmap or spec.remove_extra_whitespaces
        )
        self._surfaces = pa.array(
            [_surface_bytes(entry, trainer_spec) for entry in proto.pieces], pa.binary()
        )
        self._joins = np.zeros(2**16, bool)
        self._joins[
            [a << 8 | b for piece in pieces for a, b in pairwise(piece.encode())]
        ] = True
        self._joins.reshape(256, 256)[:, 0x80:0xC0] = True  # UTF-8 continuation bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def piece_rows(self) -> Iterator[tuple]:
        """Yield a ``PIECE_TABLE_SCHEMA`` row for each piece that can appear in an encoding.

        A BPE piece is built by merges. ``head`` and ``tail`` list the merge stages of its first and
        last symbol: the symbol length ``n`` and the maximum merge rank before the stage
        (``since``), during it (``hold``) and up to its end (``until``). BPE pieces all score 0,
        and unigram pieces have no stages.
        """
        proto = ModelProto.FromString(self.content)
        pieces = _pieces(proto)
        if proto.trainer_spec.model_type == TrainerSpec.UNIGRAM:
            yield from (
                (piece, *id_and_score, INFINITE_RANK, [], [])
                for piece, id_and_score in pieces.items()
            )
            return
        _, dense_ranks = np.unique(
            [-score for _, score in pieces.values()], return_inverse=True
        )
        ranks = dict(zip(pieces, dense_ranks.tolist()))
        for piece, (piece_id, _) in pieces.items():
            if merges := _trace_merges(piece, ranks):
                yield piece, piece_id, 0.0, ranks[piece], _build_merge_stages(
                    merges, 0
                ), _build_merge_stages(merges, 1)

    def normaliser(self) -> SentencePieceProcessor:
        """Create a SentencePiece processor that applies the model's text normalisation."""
        return SentencePieceProcessor(model_proto=self.content)

    def word_encoder(self) -> SentencePieceProcessor:
        """Create a SentencePiece processor for the already normalised output of ``words``."""
        proto = ModelProto.FromString(self.content)
        spec = proto.normalizer_spec
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise texts and split them between bytes that are never adjacent within a piece.

        No piece can span such a boundary, so words can be encoded independently. To bound lattice
        size, words longer than ``MAX_WORD_BYTES`` are split further at piece boundaries.
        """
        encoded = [self._normalised(text).encode() for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(offsets) > MAX_WORD_BYTES):
            is_boundary[
                offsets[i] + self._inner_cuts(data[offsets[i] : offsets[i + 1]])
            ] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(offsets, text_offsets).astype(np.int32), words
        )

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids, treating null or out-of-range ids as the unknown piece."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        parts = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(valid_ids), mask=ids.is_null()
        )
        prefix = b" " if self._adds_space else b""
        decoded = [
            None if data is None else data.removeprefix(prefix).decode(errors="replace")
            for data in pc.binary_join(parts, b"").to_pylist()
        ]
        return pa.array(decoded, pa.string())

    @cached_property
    def _normaliser(self):
        return self.normaliser()

    @cached_property
    def _word_encoder(self):
        return self.word_encoder()

    def _inner_cuts(self, word_bytes):
        """Return split offsets at SentencePiece token boundaries, about ``MAX_WORD_BYTES`` apart.

        Neither a merge nor the best path crosses them, so splitting does not change the encoding.
        """
        pieces = self._word_encoder.encode(word_bytes.tobytes().decode(), out_type=str)
        is_byte = np.isin(self._word_encoder.piece_to_id(pieces), self.byte_ids)
        text_lengths = pc.binary_length(
            pc.replace_substring(pa.array(pieces), SPACE_MARK, " ")
        )
        lengths = np.where(is_byte, 1, text_lengths)
        starts = np.cumsum(lengths) - lengths
        starts = starts[
            word_bytes[starts] & 0xC0 != 0x80
        ]  # Skip UTF-8 continuation bytes
        return starts[np.diff(starts // MAX_WORD_BYTES, prepend=0) > 0]

    def _normalised(self, text):
        if self._rewrites:
            text = self._normaliser.normalize(text)
        elif text and self._adds_space:
            text = f" {text}"
        return text.replace(SPACE_MARK, " ")


def _pieces(proto):
    return {
        entry.piece.replace(SPACE_MARK, " "): (piece_id, entry.score)
        for piece_id, entry in enumerate(proto.pieces)
        if entry.type == _PieceType.NORMAL
    }


def _surface_bytes(entry, trainer_spec):
    if entry.type == _PieceType.BYTE:
        return bytes([int(entry.piece[1:-1], 16)])
    special_surfaces = {
        _PieceType.CONTROL: "",
        _PieceType.UNKNOWN: trainer_spec.unk_surface,
    }
    return special_surfaces.get(
        entry.type, entry.piece.replace(SPACE_MARK, " ")
    ).encode()


def _trace_merges(piece: str, ranks: Mapping[str, int]):
    """Return the BPE merges that build ``piece``, or None if it is unreachable.

    Each entry holds the lengths of the first and last symbol before the merge, and the merge rank.
    """
    symbols, merges = list(piece), []
    while len(symbols) > 1:
        rank, i = min(
            (ranks.get(a + b, INFINITE_RANK), i)
            for i, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == INFINITE_RANK:
            return None
        merges.append((len(symbols[0]), len(symbols[-1]), rank))
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return [*merges, (len(piece), len(piece), INFINITE_RANK)]


def _build_merge_stages(merges, side):
    stages, prior_max_rank = [], -1
    for length, stage_merges in groupby(merges, lambda merge: merge[side]):
        stage_max_rank = max(rank for *_, rank in stage_merges)
        stages.append(
            (
                length,
                prior_max_rank,
                stage_max_rank,
                max(prior_max_rank, stage_max_rank),
            )
        )
        prior_max_rank = max(prior_max_rank, stage_max_rank)
    return stages
