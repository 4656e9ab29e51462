"""SentencePiece encoding and decoding by shared-prefix Viterbi.

A text is cut into marked words: white-space marks and what follows them, cut further where no piece of the
vocabulary could join two characters, as between a word and most signs.  Each task sorts its
distinct marked words, which is a depth-first walk of their trie, and extends one table of
forward states character by character; a word starts from the states of the prefix that it
shares with the word before it.

For unigram models a state is the best score of a segmentation that ends there.  Byte-pair
models define their result by merges, not by a best sum of scores; but of all pieces that may end at a
place, exactly one can follow the state at its start without the merges joining or splitting the two,
so the same forward pass finds the merge result.  Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from marketlens.llm import flat

MARK = "▁"
NORMAL, BYTE = 1, 6
NO_BYTE = np.zeros(256, bool)


class PieceModel:
    """Vocabulary of a SentencePiece model file with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix:
            raise ValueError("the model changes texts before it encodes them, so they would not come back whole")
        self.merges = model.trainer_spec.model_type == 2
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.pieces = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.score_of = {p: self.scores[i] for p, i in self.ids.items()}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so unknown characters would be lost")
        surface = {i: p.replace(MARK, " ").encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.surfaces = [surface.get(i, b"") for i in range(len(model.pieces))]
        self.unknown = min(self.scores[i] for i in self.ids.values()) - 10
        # Texts may be cut before a character wherever no piece holds the two bytes on either side.
        self.cuts = np.ones((256, 256), bool)
        self.cuts[:, 0x80:0xC0] = False
        # White space may stand in a text as a space or as the mark itself, also side by side.
        spelt = [" " + MARK + " ", *self.ids, *(p.replace(MARK, " ") for p in self.ids)]
        held = np.frombuffer("\0".join(spelt).encode(), np.uint8)
        self.cuts[held[:-1], held[1:]] = False


def merged(model: PieceModel, text: str) -> list[str]:
    """The text's pieces by merging the best-scored neighbours until none is in the vocabulary."""
    parts, score, never = list(text), model.score_of.get, -float("inf")
    pairs = [score(a + b, never) for a, b in zip(parts, parts[1:])]
    while pairs and (best := max(pairs)) > never:
        i = pairs.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = score(parts[i - 1] + parts[i], never)
        if i < len(pairs):
            pairs[i] = score(parts[i] + parts[i + 1], never)
    return parts


#: Texts encoded together, pieces decoded together and answers kept by a segmenter: they bound a task's memory.
ENCODED_BYTES = 2 << 20
DECODED_PIECES = 1 << 18
KEPT_ANSWERS = 1 << 20
KEPT_WORDS = 1 << 18


class Segmenter:
    """Encodes sorted words, keeping the forward states of the last one."""

    def __init__(self, model: PieceModel):
        self.model, self.follows, self.known = model, {}, {}
        # Every ending of a piece, with the piece's id if it is a whole one: a text that is none begins no piece further left.
        self.endings = {p[i:]: -1 for p in model.ids for i in range(1, len(p))} | model.ids

    def _may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are; the answer is kept."""
        if len(self.follows) >= KEPT_ANSWERS:
            self.follows.clear()
        pair = [self.model.pieces[before], self.model.pieces[piece]]
        known = self.follows[before << 32 | piece] = merged(self.model, "".join(pair)) == pair
        return known

    def encode(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word; sorted words share the most work, and words of earlier calls take none."""
        fresh = [w for w in words if w not in self.known]
        if len(self.known) + len(fresh) > KEPT_WORDS:
            self.known, fresh = {}, words
        self.known.update(zip(fresh, self._encode_sorted(fresh)))
        return [self.known[w] for w in words]

    def _encode_sorted(self, words: list[str]) -> list[list[int]]:
        scores, ending, follows, by_merges = self.model.scores, self.endings.get, self.follows.get, self.model.merges
        out, previous = [], ""
        # Of each prefix: where its last piece starts, that piece (-1 for an unknown character), and the prefix's score.
        starts, last, best = [0], [-1], [0.0]
        for word in words:
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del starts[shared + 1:], last[shared + 1:], best[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start, piece, score = end - 1, -1, best[end - 1] + self.model.unknown
                begins, begin = [], end - 1
                while begin >= 0 and (number := ending(word[begin:end])) is not None:
                    if number >= 0:
                        begins.append((begin, number))
                    begin -= 1
                for begin, number in reversed(begins):
                    if by_merges:
                        before = last[begin]
                        # Nothing merges with an unknown character.
                        fits = before < 0 or follows(before << 32 | number)
                        if fits is None:
                            fits = self._may_follow(before, number)
                        if fits:
                            start, piece = begin, number
                            break
                    elif best[begin] + scores[number] > score:
                        start, piece, score = begin, number, best[begin] + scores[number]
                starts.append(start)
                last.append(piece)
                best.append(score)
            found, end = [], len(word)
            while end:
                if last[end] >= 0:
                    found.append(last[end])
                else:
                    found.extend(self.model.bytes[b] for b in reversed(word[starts[end]:end].encode()))
                end = starts[end]
            out.append(found[::-1])
            previous = word
        return out


def _ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``pieces``, the piece ids of each whole ``text``, to ``docs``.

    An existing column of this name is replaced; all others stay.  Null stays null; the empty text has no pieces.  The
    white-space mark itself, where a text holds it, is coded as a space and so comes back as one.
    """
    docs = docs.drop("pieces")
    schema = StructType([*docs.schema.fields, StructField("pieces", ArrayType(IntegerType()))])

    def run(batches):
        segmenter = Segmenter(model)
        for batch in flat.slices(batches, most_bytes=ENCODED_BYTES):
            text, offsets = flat.flatten(batch.column("text"))
            filled = np.diff(offsets) > 0
            # Every text but the empty one gets a mark in front.
            begins = offsets + np.append(0, np.cumsum(filled))
            data = np.full(begins[-1], 32, np.uint8)
            inside = np.ones(len(data), bool)
            inside[begins[:-1][filled]] = False
            data[inside] = text
            first = np.append(False, model.cuts[data[:-1], data[1:]])[:len(data)]
            first[begins[:-1][filled]] = True
            starts = np.flatnonzero(first)
            _, example, which = np.unique(flat.hash_words(data, starts, skip=NO_BYTE), return_index=True, return_inverse=True)
            raw, ends = data.tobytes(), np.append(starts, len(data))
            words = [raw[ends[i]:ends[i + 1]].decode("utf-8", "replace").replace(" ", MARK) for i in example.tolist()]
            order = sorted(range(len(words)), key=words.__getitem__)
            coded = segmenter.encode([words[i] for i in order])
            sizes, place = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            sizes[order] = [len(x) for x in coded]
            place[order] = np.cumsum(sizes[order]) - sizes[order]
            ids = _ragged(np.array([i for x in coded for i in x], np.int32), place[which], sizes[which])
            before = np.append(0, np.cumsum(sizes[which]))[np.searchsorted(starts, begins)]
            lists = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(ids))
            lists = pa.compute.if_else(batch.column("text").is_valid(), lists, pa.nulls(len(lists), lists.type))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "pieces"])

    return docs.mapInArrow(run, schema)


def _slices_of_pieces(batches):
    """Cut batches so that each piece of them holds few enough ids; a longer list stands alone."""
    for batch in batches:
        ends = np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(batch.column("pieces")), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            upto = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + DECODED_PIECES, "right")), at + 1)
            yield batch.slice(at, upto - at)
            at = upto


def decode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that ``pieces`` stand for, to ``docs``.

    An existing column of this name is replaced; all others stay.  Null stays null; control pieces stand for nothing.
    Ids outside the vocabulary raise an error.
    """
    docs = docs.drop("decoded")
    schema = StructType([*docs.schema.fields, StructField("decoded", BinaryType())])
    surfaces = np.frombuffer(b"".join(model.surfaces), np.uint8)
    sizes = np.array([len(x) for x in model.surfaces])
    starts = np.cumsum(sizes) - sizes

    def run(batches):
        for batch in _slices_of_pieces(batches):
            lists = batch.column("pieces")
            counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
            ids = lists.flatten().to_numpy()
            data = _ragged(surfaces, starts[ids], sizes[ids])
            ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(counts))]
            filled = np.diff(ends) > 0
            keep = np.ones(len(data), bool)
            keep[ends[:-1][filled]] = False  # the mark in front
            offsets = (ends - np.append(0, np.cumsum(filled))).astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])
            texts = pa.compute.if_else(lists.is_valid(), texts, pa.nulls(len(lists), pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(run, schema)
