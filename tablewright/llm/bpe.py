"""Byte-level BPE encoding and decoding without regular expressions.

Text is cut into pieces by a small automaton over character classes.  The
effect of a character on the automaton's state is a function of eight values,
and composing such functions is associative, so blocks of text are summarised
side by side, the summaries chained, and every character's state filled in by
array operations.  Each piece is then merged by rank once and cached.

The pieces are those of this pattern:
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
"""

from __future__ import annotations

import base64
import functools
import heapq
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tablewright.llm.arrow_text import binary_array, groups, map_texts, text_buffers

# Character classes.
LETTER, NUMBER, OTHER, SPACE, WHITE = range(5)
# What a character does to a piece in progress.  GAP is white space followed by
# more of it or by the end, LONE_WHITE is white space other than a blank before a
# word, SHORT and LONG are apostrophes of contractions of two and three characters.
(S_LETTER, S_NUMBER, S_OTHER, S_BLANK, S_LONE_WHITE, S_GAP, S_SHORT, S_LONG, S_END) = range(9)
# States: FRESH starts a piece with any character, BLANK waits for a word to
# join, ONE_LEFT and TWO_LEFT are inside a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, BLANK, IN_GAP, ONE_LEFT, TWO_LEFT = range(8)
CACHED_PIECES = 200_000
SHORT_PIECE = 32
BLOCK = 128
NEVER = 1 << 60  # the rank of a pair that is no token


def load_ranks(path: str) -> bytes:
    """The rank file's content: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@functools.cache
def class_table() -> np.ndarray:
    """The class of every code point, by the tokenizer library's own edition of Unicode.

    Python's edition may be older and lack letters.  An encoding whose pattern is a
    single class gives back just the characters of that class.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        members = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(members.encode_ordinary(every)).decode("utf-8")
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[32] = SPACE
    return table


def transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each symbol and state: the next state, and whether a piece starts here."""
    step = np.zeros((9, 8), np.uint8)
    starts = np.ones((9, 8), bool)
    step[[S_LETTER, S_NUMBER, S_OTHER]] = [[IN_LETTERS], [IN_NUMBERS], [IN_OTHER]]
    step[[S_BLANK, S_LONE_WHITE, S_GAP, S_END]] = [[BLANK], [FRESH], [IN_GAP], [FRESH]]
    for symbol, own in ((S_LETTER, IN_LETTERS), (S_NUMBER, IN_NUMBERS), (S_OTHER, IN_OTHER)):
        starts[symbol, [own, BLANK]] = False
    starts[S_GAP, IN_GAP] = False
    # An apostrophe opens a contraction only where a piece would start with it.
    for symbol, left in ((S_SHORT, ONE_LEFT), (S_LONG, TWO_LEFT)):
        step[symbol] = left
        step[symbol, [IN_OTHER, BLANK]] = IN_OTHER
        starts[symbol, [IN_OTHER, BLANK]] = False
    # Inside a contraction the next characters belong to it whatever they are.
    step[:S_END, ONE_LEFT], step[:S_END, TWO_LEFT] = FRESH, ONE_LEFT
    starts[:S_END, [ONE_LEFT, TWO_LEFT]] = False
    return step, starts


def symbols(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Each character's symbol; ``ends`` marks the separator after each text."""
    kind = classes[points]
    kind[ends] = WHITE  # white space that ends a text has no word after it
    symbol = np.array([S_LETTER, S_NUMBER, S_OTHER, S_BLANK, S_LONE_WHITE], np.uint8)[kind]
    white = kind >= SPACE
    symbol[:-1][white[:-1] & white[1:]] = S_GAP
    symbol[ends] = S_END
    at = np.flatnonzero(points[:-1] == ord("'"))
    one = points[at + 1]
    two = points[np.minimum(at + 2, len(points) - 1)]
    one = np.where(symbol[at + 1] == S_END, 0, one)
    symbol[at[np.isin(one, [ord(c) for c in "stmd"])]] = S_SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    symbol[at[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = S_LONG
    return symbol


def four_step_table(step: np.ndarray) -> np.ndarray:
    """The composed effect of every run of four symbols on every state."""
    two = step[:, step].transpose(1, 0, 2).reshape(81, 8)  # first symbol, second, state
    return two[:, two].transpose(1, 0, 2).reshape(6561, 8)


def piece_starts(symbol: np.ndarray, step: np.ndarray, starts: np.ndarray,
                 fours: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character, by a blocked scan of composed transitions."""
    rows = -(-len(symbol) // BLOCK)
    grid = np.full(rows * BLOCK, S_END, np.uint8)
    grid[:len(symbol)] = symbol
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T)
    keys = grid.reshape(BLOCK // 4, 4, rows).astype(np.intp)
    keys = ((keys[:, 0] * 9 + keys[:, 1]) * 9 + keys[:, 2]) * 9 + keys[:, 3]
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for key in keys:  # the function of each whole block
        whole = fours.ravel()[key[:, None] * 8 + whole]
    state, entry = FRESH, []
    for function in whole.tolist():  # the state that each block begins in
        entry.append(state)
        state = function[state]
    state, found = np.array(entry, np.uint8), np.empty((BLOCK, rows), bool)
    for i, column in enumerate(grid):
        key = column * np.uint8(8) + state
        found[i] = starts.ravel()[key]
        state = step.ravel()[key]
    return found.T.ravel()[:len(symbol)]


class PairTable:
    """The rank that two neighbouring tokens merge into, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.keys, self.ranks = (np.array(x, np.int64) for x in zip(*pairs))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], NEVER)


def merge_pieces(pieces: list[bytes], single: np.ndarray, table: PairTable) -> list[bytes]:
    """Token numbers of short pieces: in all of them at once, the lowest-ranked pair merges, leftmost on ties.

    ``single`` has the rank of each byte.  Each round shortens every piece that
    still has a pair to merge by one token.
    """
    sizes = np.array([len(p) for p in pieces])
    wide = int(sizes.max()) + 1
    inside = np.arange(wide) < sizes[:, None]
    tokens = np.full((len(pieces), wide), -1, np.int64)
    tokens[inside] = single[np.frombuffer(b"".join(pieces), np.uint8)]
    pairs = table.merged(tokens[:, :-1], tokens[:, 1:])
    rows, done = np.arange(len(pieces)), [b""] * len(pieces)
    while len(rows):
        at = pairs.argmin(1)
        every = np.arange(len(rows))
        best = pairs[every, at]
        over = best == NEVER
        if over.any():
            ended = tokens[over]
            counts = (ended >= 0).sum(1)
            packed, stops = ended[ended >= 0].astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            for row, start, stop in zip(rows[over].tolist(), [0, *stops], stops):
                done[row] = packed[start:stop]
            rows, tokens, pairs, at, best = (x[~over] for x in (rows, tokens, pairs, at, best))
            every = np.arange(len(rows))
            if not len(rows):
                break
        tokens[every, at] = best
        keep = np.ones(tokens.shape, bool)
        keep[every, at + 1] = False
        tokens = tokens[keep].reshape(len(rows), -1)
        keep = np.ones(pairs.shape, bool)
        keep[every, at] = False
        pairs = pairs[keep].reshape(len(rows), -1)
        if pairs.shape[1] == 0:
            pairs = np.full((len(rows), 1), NEVER)
            continue
        right = np.minimum(at + 1, tokens.shape[1] - 1)
        after = np.where(at + 1 < tokens.shape[1], table.merged(best, tokens[every, right]), NEVER)
        pairs[every, np.minimum(at, pairs.shape[1] - 1)] = after
        inner = np.flatnonzero(at)
        pairs[inner, at[inner] - 1] = table.merged(tokens[inner, at[inner] - 1], best[inner])
    return done


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a queue, whose work stays in proportion to the piece."""
    ends = list(range(1, len(piece) + 1))  # of the token that starts at each index; 0 once merged
    before = list(range(-1, len(piece) - 1))
    queue = [(rank, i, i + 2) for i in range(len(piece) - 1)
             if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, left, end = heapq.heappop(queue)
        middle = ends[left]
        if not middle or middle >= len(piece) or ends[middle] != end:
            continue  # one of the two has merged otherwise
        ends[left], ends[middle] = end, 0
        if end < len(piece):
            before[end] = left
            if (rank := ranks.get(piece[left:ends[end]])) is not None:
                heapq.heappush(queue, (rank, left, ends[end]))
        if left and (rank := ranks.get(piece[before[left]:end])) is not None:
            heapq.heappush(queue, (rank, before[left], end))
    out, at = [], 0
    while at < len(piece):
        out.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return out


class PieceCache(dict):
    """Encoded pieces, each as the little-endian 32-bit numbers of its tokens."""

    def __init__(self, ranks: dict[bytes, int], table: PairTable):
        super().__init__()
        self.ranks, self.table = ranks, table
        self.single = np.array([ranks[bytes([i])] for i in range(256)])

    def add(self, pieces: list[bytes]) -> None:
        """Encode those of ``pieces`` that are not here yet."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        missing = set(pieces).difference(self)
        whole = [p for p in missing if p in self.ranks]
        self.update((p, self.ranks[p].to_bytes(4, "little")) for p in whole)
        missing.difference_update(whole)
        short = [p for p in missing if len(p) <= SHORT_PIECE]
        if short:
            self.update(zip(short, merge_pieces(short, self.single, self.table)))
        for piece in missing:
            if len(piece) > SHORT_PIECE:
                self[piece] = np.array(merge_long_piece(piece, self.ranks), "<u4").tobytes()


def encoding_tables(content: bytes) -> tuple[dict[bytes, int], PairTable, np.ndarray]:
    """What an encoder looks up: ranks, pairs and character classes; made once and sent to the tasks."""
    ranks = parse_ranks(content)
    return ranks, PairTable(ranks), class_table()


def encoder(tables: tuple[dict[bytes, int], PairTable, np.ndarray]):
    """A function from a column of texts to their token numbers and token end offsets."""
    ranks, pairs, classes = tables
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    (step, starts), cache = transition_tables(), PieceCache(ranks, pairs)
    fours = four_step_table(step)

    def encode(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffers(column)
        ids, ends = [], []
        for first, last in groups(offsets):
            raw = [data[offsets[i]:offsets[i + 1]].tobytes() for i in range(first, last)]
            blob = b"\n".join(raw) + b"\n"
            points = np.frombuffer(blob.decode("utf-8").encode("utf-32-le"), np.uint32)
            width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
            at = np.concatenate([[0], np.cumsum(width)])
            stops = np.cumsum([len(r) + 1 for r in raw])
            cut = at[:-1][piece_starts(symbols(points, np.searchsorted(at, stops - 1), classes), step, starts, fours)]
            bounds = cut.tolist()
            pieces = [blob[i:j] for i, j in zip(bounds, bounds[1:] + [len(blob)])]
            cache.add(pieces)
            which = np.searchsorted(cut, np.concatenate([[0], stops])).tolist()
            for row in range(last - first):
                a, b = which[row], which[row + 1] - 1  # the separator is a piece too
                tokens = b"".join(map(cache.__getitem__, pieces[a:b]))
                ids.append(tokens)
                ends.append(np.cumsum(lengths[np.frombuffer(tokens, "<u4")]).astype("<u4").tobytes())
        return [binary_array(ids), binary_array(ends)]

    return encode


def decoder(content: bytes):
    """A function from a column of packed token numbers to the bytes they stand for."""
    ranks = parse_ranks(content)
    size = max(ranks.values()) + 1
    tokens = [b""] * size
    for token, rank in ranks.items():
        tokens[rank] = token

    def decode(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffers(column)
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            ids = np.frombuffer(data[a:b].tobytes(), "<u4").tolist()
            out.append(b"".join(map(tokens.__getitem__, ids)))
        return [binary_array(out)]

    return decode


ENCODED = StructType([StructField("token_ids", BinaryType()), StructField("token_ends", BinaryType())])
DECODED = StructType([StructField("decoded", BinaryType())])


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text",
                 carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_ends``, both packed as little-endian 32-bit numbers.

    ``token_ends`` holds each token's end as a byte offset in the text, so any
    span can be found and decoded alone.  A null or empty text has no tokens.
    Repeated rows are encoded alike and all kept; a column that is already named
    as an output is replaced.  ``rank_file`` is read where this function is called.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoding_tables(load_ranks(rank_file)))
    return map_texts(docs, [text], docs.columns if carry is None else carry, ENCODED,
                     lambda: encoder(shared.value))


def decode_tokens(encoded: DataFrame, rank_file: str, token_ids: str = "token_ids",
                  carry: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its packed ``token_ids`` stand for; null gives none."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_ranks(rank_file))
    return map_texts(encoded, [token_ids], encoded.columns if carry is None else carry, DECODED,
                     lambda: decoder(shared.value))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rank_file = default_rank_file()
    encoded = encode_texts(docs, rank_file, carry=["doc_id"]).drop("token_ends")
    decoded = decode_tokens(encoded, rank_file)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
