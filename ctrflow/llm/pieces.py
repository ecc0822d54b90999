"""SentencePiece encoding and decoding as joins over a lattice.

Each distinct word of a corpus is cut into all substrings that could be a
piece. A join with the vocabulary leaves the lattice's edges, which are
grouped by word, and a fold over them keeps the likeliest way to each place
(Viterbi). Texts then take their ids from the table of solved words. Words of
over ``LONGEST_JOINED`` characters are too long for the join and seldom occur
twice; they are solved one by one, over their whole length.

Pieces are scored by how early they stand in the vocabulary, as Zipf's law
has it, since merge-based vocabularies hold ranks and no probabilities. The
likeliest pieces can differ from those that replaying the merges would give.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.text import read_table
from ctrflow.llm.tokens import tokenizer_file

EDGE = "▁"
# A word starts with the space before it.
SPACES = " +(?= [^ ])| +"
WORDS = " ?[^ ]+|" + SPACES
LETTERS = "A-Za-z\u00C0-\u024F"
LETTER_WORDS = f" ?[{LETTERS}]+| ?[^ {LETTERS}]+|" + SPACES
LONGEST_JOINED = 200
# Log chances: what each piece costs besides its rank, and a character spelled in bytes.
PER_PIECE, BYTE_SCORE = 2.3, -60.0
SPELLED = 1 << 30
GROUP, HELD_WORDS, HELD_EDGES = 256, 100_000, 500_000
# Larger blocks repeat fewer words between them, smaller ones need less memory.
BLOCK_BYTES = 1 << 24


def vocabulary(model: bytes) -> list[tuple[str, int]]:
    """(piece, id) of a model's ordinary pieces, with spaces written as spaces."""
    import sentencepiece
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [(known.id_to_piece(i).replace(EDGE, " "), i)
            for i in range(known.get_piece_size())
            if not (known.is_control(i) or known.is_unknown(i) or known.is_byte(i) or known.is_unused(i))]


def first_byte(model: bytes) -> int:
    """The id of the piece for byte 0; the other bytes follow it."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model).piece_to_id("<0x00>")


def word_pattern(pieces: list[tuple[str, int]]) -> str:
    """The pattern of words that no piece reaches across.

    Words also end between letters and other characters if each piece has
    only one of the two kinds. That leaves far fewer distinct words.
    """
    whole = re.compile(LETTER_WORDS).fullmatch
    return LETTER_WORDS if all(whole(piece) for piece, _ in pieces) else WORDS


def words_of(text: Column, pattern: str) -> Column:
    """A text's words; a space is put before the text, as before any word."""
    return F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern), F.lit(0))


def solve_long_word(word: str, pieces: dict[str, int], longest: int, zero: int) -> list[int]:
    """The ids that ``solve_words`` would give a word of any length; ``pieces`` has no piece of over ``longest`` characters."""
    scores, steps = [0.0], [(0, 0)]
    for end in range(1, len(word) + 1):
        best, step = -math.inf, (0, 0)
        for start in range(max(0, end - longest), end):
            piece = pieces.get(word[start:end], -1)
            if piece < 0 and end - start > 1:
                continue
            score = scores[start] + (BYTE_SCORE if piece < 0 else -math.log(piece + 1.0) - PER_PIECE)
            if score > best:
                best, step = score, (start, piece)
        scores.append(best)
        steps.append(step)
    ids, end = [], len(word)
    while end:
        start, piece = steps[end]
        ids += [piece] if piece >= 0 else [zero + byte for byte in reversed(word[start:end].encode())]
        end = start
    return ids[::-1]


def best_ways(edges: np.ndarray, zero: int) -> pa.ListArray:
    """Each word's ids along the likeliest way through its lattice (Viterbi).

    ``edges`` are those of :func:`solve_words`, word after word, each word's
    in the order of their starts. The first joins its first two places. Places
    are settled from left to right, each for all words at once.
    """
    end, start, piece = edges >> 40, edges >> 32 & 255, edges & 0x7FFFFFFF
    word = np.cumsum((start == 1) & (end == 2)) - 1
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    last = np.maximum.reduceat(end, heads)
    first = np.cumsum(last + 1) - last - 1
    spelled = piece >= SPELLED
    gain = np.where(spelled, BYTE_SCORE, -np.log(np.where(spelled, 0, piece) + 1.0) - PER_PIECE)
    score, step = np.zeros(first[-1] + last[-1] + 1), np.zeros(first[-1] + last[-1] + 1, np.int64)
    order = np.argsort(end, kind="stable")
    for here in np.split(order, np.flatnonzero(np.diff(end[order])) + 1):
        total = score[first[word[here]] + start[here]] + gain[here]
        cuts = np.flatnonzero(np.diff(word[here], prepend=-1))
        best = np.maximum.reduceat(total, cuts)
        # Of equally likely ways, the one whose last piece is longest.
        taken = here[total == np.repeat(best, np.diff(cuts, append=len(here)))]
        taken = taken[np.diff(word[taken], prepend=-1) > 0]
        place = first[word[taken]] + end[taken]
        score[place], step[place] = best, taken

    ways, at = [], step[first + last]
    while len(at):
        ways.append(at)
        at = at[start[at] > 1]
        at = step[first[word[at]] + start[at]]
    way = np.sort(np.concatenate(ways))
    ids, n_ids = piece[way], np.ones(len(way), np.int64)
    odd = np.flatnonzero(spelled[way])
    if len(odd):
        letters = [chr(c).encode() for c in (ids[odd] - SPELLED).tolist()]
        n_ids[odd] = [len(letter) for letter in letters]
        ids, odd = np.repeat(ids, n_ids), np.repeat(spelled[way], n_ids)
        ids[odd] = np.frombuffer(b"".join(letters), np.uint8).astype(np.int64) + zero
    sizes = np.bincount(word[way], n_ids, len(heads)).astype(np.int32)
    return listed(sizes, ids)


def listed(sizes: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Lists of ``sizes`` ids each."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids, pa.int32()))


def solve_words(words: DataFrame, model: bytes) -> DataFrame:
    """(to_block, number, ids) for each of the ``places`` of distinct ``words``, packed by block.

    A character without a piece becomes its UTF-8 bytes' pieces.
    An edge is one number, so that many fit in memory: where it ends, where
    it starts, and its piece's id or, from ``SPELLED`` on, its character.
    The word's places go with its first edge only.
    """
    pieces, zero = vocabulary(model), first_byte(model)
    longest = max(len(p[0]) for p in pieces)
    table = F.broadcast(words.sparkSession.createDataFrame(pieces, "piece string, id int"))
    size = F.length("word")
    edges = words.select("word", "places", F.explode(F.sequence(F.lit(1), size)).alias("start")) \
        .select("word", "places", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("start") + 1))).alias("length")) \
        .withColumn("piece", F.substring("word", F.col("start"), F.col("length"))) \
        .join(table, "piece", "left").filter((F.col("length") == 1) | F.col("id").isNotNull())
    edge = F.shiftleft((F.col("start") + F.col("length")).cast("long"), 40) + F.shiftleft(F.col("start").cast("long"), 32) \
        + F.coalesce("id", F.ascii("piece") + SPELLED)
    opening = (F.col("start") == 1) & (F.col("length") == 1)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(rows: pa.Table) -> pa.RecordBatch:
            places = rows.column("places").drop_null()
            to_block, number = pc.list_flatten(places).combine_chunks().flatten()
            ids = best_ways(rows.column("edge").to_numpy(), zero)
            word = np.repeat(np.arange(len(ids)), pc.list_value_length(places).to_numpy())
            return pa.RecordBatch.from_arrays([to_block, number, ids.take(pa.array(word))], names=["to_block", "number", "ids"])

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += batch.num_rows
            if held >= HELD_EDGES:
                rows = pa.Table.from_batches(waiting)
                whole = int(np.flatnonzero(rows.column("places").is_valid().to_numpy())[-1])
                if whole:
                    yield solved(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
                held = rows.num_rows - whole
        if held:
            yield solved(pa.Table.from_batches(waiting))

    return edges.select(F.when(opening, F.col("places")).alias("places"), edge.alias("edge")) \
        .mapInArrow(lambda batches: pack_solved(solve(batches)), "to_block long, words binary")


def packed(rows: list[pa.RecordBatch], level: int = 1) -> bytes:
    """``rows``, compressed; :func:`unpacked` gives them back."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as out:
        for batch in rows:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(column: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """The rows in every value of a column of packed rows, some at a time."""
    for value in column:
        yield from pa.ipc.open_stream(value.as_buffer())


def pack_texts(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``block_bytes`` of text in the order of the rows, under a digest of their content."""
    def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        texts = packed(rows, level=6)
        name = int.from_bytes(hashlib.blake2b(texts, digest_size=8).digest(), "little", signed=True)
        return pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([texts], pa.binary())], names=["block", "texts"])

    waiting, held = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, GROUP):
            waiting.append(batch.slice(first, GROUP))
            held += waiting[-1].nbytes
            if held >= block_bytes:
                yield block(waiting)
                waiting, held = [], 0
    if waiting:
        yield block(waiting)


def pack_solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solved words (to_block, number, ids) packed by block, at most ``HELD_WORDS`` at a time."""
    def by_block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).sort_by([("to_block", "ascending"), ("number", "ascending")]).combine_chunks()
        names, numbers = table.column("to_block").to_numpy(), table.column("number").to_numpy()
        ids = table.column("ids").combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        ends, flat = ids.offsets.to_numpy(), ids.values
        cuts = [*np.flatnonzero(np.diff(names, prepend=names[0] - 1)).tolist(), len(names)]
        parts = []
        for a, b in zip(cuts, cuts[1:]):
            # Steps and sizes are small numbers, which pack better than numbers and offsets.
            columns = [np.diff(numbers[a:b], prepend=0), np.diff(ends[a:b + 1]), flat.slice(ends[a], ends[b] - ends[a])]
            parts.append(packed([pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int32())) for c in columns],
                                                            names=["steps", "sizes", "ids"])]))
        return pa.RecordBatch.from_arrays([pa.array(names[cuts[:-1]]), pa.array(parts, pa.binary())], names=["to_block", "words"])

    waiting, held = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            held += batch.num_rows
        if held >= HELD_WORDS:
            yield by_block(waiting)
            waiting, held = [], 0
    if waiting:
        yield by_block(waiting)


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def encode_pieces(docs: DataFrame, model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, text, ids) per row of ``docs``; a null text is empty and has no ids.

    Texts are packed where they are read and shuffled once, compressed. A
    block numbers its words, tells each once and gets its ids back under that
    number, so a word is sent to every block at most, however common.
    """
    pieces, zero = vocabulary(model), first_byte(model)
    pattern, longest = word_pattern(pieces), max(len(p[0]) for p in pieces)

    def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = re.compile(pattern).findall
        for batch in batches:
            for name, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {}
                for rows in unpacked([block]):
                    for text in rows.column(1).to_pylist():
                        found.update(dict.fromkeys(split(" " + text) if text else ()))
                # Words that begin alike lie together, so that the shuffle compresses them well.
                short = sorted((w, n) for n, w in enumerate(found) if len(w) <= LONGEST_JOINED)
                words, numbers = zip(*short) if short else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(words), pa.int64()), pa.array(numbers, pa.int32()),
                                                  pa.array(words, pa.string())], names=["to_block", "number", "word"])

    blocks = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(lambda batches: pack_texts(batches, block_bytes), "block long, texts binary").repartition("block")
    words = blocks.mapInArrow(words_in, "to_block long, number int, word string").repartition("word") \
        .groupBy("word").agg(F.collect_list(F.struct("to_block", "number")).alias("places"))
    solved = solve_words(words, model)

    def fill(blocks: pa.Table, words: pa.Table) -> pa.Table:
        split, numbers, texts = re.compile(pattern).findall, Numbers(), []
        for rows in unpacked(blocks.column("texts")):
            found = [split(" " + t) if t else [] for t in rows.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)])
            texts.append((rows, ends, np.fromiter((numbers[w] for f in found for w in f), np.int32, ends[-1])))
        # Where each word's ids lie in ``ids``, and how many they are.
        first, size, ids, held = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64), [], 0
        for part in unpacked(words.column("words")):
            steps, sizes, values = (c.values.to_numpy() for c in part.columns)
            known = np.cumsum(steps)
            first[known], size[known] = held + np.cumsum(sizes) - sizes, sizes
            ids.append(values)
            held += len(values)
        table = dict(reversed(pieces))
        for word, number in numbers.items():
            if len(word) > LONGEST_JOINED:
                ids.append(np.array(solve_long_word(word, table, longest, zero), np.int32))
                first[number], size[number] = held, len(ids[-1])
                held += len(ids[-1])
        numbers.clear()
        ids, made = np.concatenate([np.zeros(0, np.int32), *ids]), []
        for rows, ends, told in texts:
            sizes = size[told]
            stops = np.cumsum([0, *sizes])
            places = np.repeat(first[told] - stops[:-1], sizes) + np.arange(stops[-1])
            made.append(pa.RecordBatch.from_arrays([*rows.columns, listed(np.diff(stops[ends]), ids[places])], names=["doc_id", "text", "ids"]))
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(made)

    return blocks.groupBy("block").cogroup(solved.groupBy("to_block")).applyInArrow(fill, "doc_id long, text string, ids array<int>")


def decode_pieces(ids: DataFrame, model: bytes) -> DataFrame:
    """``ids`` (with a column ``ids``) with ``decoded``, the text that the ids stand for."""
    zero = first_byte(model)
    spelled = {i: piece.encode().hex() for piece, i in vocabulary(model)} | {zero + b: f"{b:02x}" for b in range(256)}
    table = F.split(F.lit(",".join(spelled.get(i, "") for i in range(max(spelled) + 1))), ",")
    found = F.unhex(F.array_join(F.transform("ids", lambda i: F.element_at(table, i + 1)), ""))
    return ids.withColumn("decoded", F.make_valid_utf8(F.substring(found, F.lit(2), F.octet_length(found)).cast("string")))


def encode_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether decoding them restores its text."""
    return tokenize(read_table(spark, folder, "documents"))


def tokenize(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_tokens, ids, restored) with the default vocabulary."""
    _, model = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, model, block_bytes), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", (F.col("decoded") == F.col("text")).alias("restored"))
