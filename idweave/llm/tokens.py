"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a word has exactly one last token in its encoding.  An
Aho-Corasick automaton, a trie of the vocabulary's tokens with failure links,
lists the tokens that end at each byte; the last token is the one whose own
prefix has an encoding and whose pair with that encoding's last token would not
merge differently.  Following the stored tokens back from the end gives the same
ids as applying the merges in order.  A prefix has the same last token in every
word, so new words are encoded in sorted order and share what they begin with.
"""

from __future__ import annotations

import hashlib
import json
from array import array

import regex
from pyspark.sql import DataFrame

from idweave.llm.texts import GroupWork, add_text_columns

# How byte-level vocabularies split a text before encoding: contractions, words,
# numbers and punctuation with the space before them, and runs of white space.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 50_000  # encoded words that a task gathers before it forgets those it has not met since the last time
KEPT_PAIRS = 1 << 17  # pairs of tokens that a task remembers
LONG_WORD = 64  # characters; longer words are not remembered


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and the automaton of one vocabulary file (JSON text)."""

    def __init__(self, source: str) -> None:
        file = json.loads(source)
        letters = printable_bytes()
        ids, merges = file["model"]["vocab"], file["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes: dict[int, bytes] = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                                        if token not in self.special}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        # Of each merge: its rank. Of each merged token: its two parts and the rank that made it.
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.fitting: dict[int, bool] = {}
        self._build_automaton()

    def _build_automaton(self) -> None:
        """States are prefixes of tokens; ``ending`` lists the tokens that end in a state, longest first."""
        step: list[dict[int, int]] = [{}]
        own: list[int | None] = [None]
        plain = {i: b for i, b in self.bytes.items() if i not in self.special.values()}
        for i, token in plain.items():
            state = 0
            for byte in token:
                if byte not in step[state]:
                    step[state][byte] = len(step)
                    step.append({})
                    own.append(None)
                state = step[state][byte]
            own[state] = i
        fall = [0] * len(step)
        ending: list[tuple[tuple[int, int], ...]] = [()] * len(step)
        row = [0]
        for state in row:
            if own[state] is not None:
                ending[state] = ((own[state], len(plain[own[state]])), *ending[fall[state]])
            else:
                ending[state] = ending[fall[state]]
            for byte, after in step[state].items():
                back = fall[state]
                while state and back and byte not in step[back]:
                    back = fall[back]
                fall[after] = step[back].get(byte, 0) if state else 0
                row.append(after)
        self.step, self.fall, self.ending = step, fall, ending

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their joined bytes are encoded.

        They do unless some merge across the border comes before a merge that
        made the parts touching it, so both tokens are taken apart from the
        latest merge on, and each pair that meets at the border is looked at.
        Of equal merges the left one happens first: one across the border beats
        an equal one inside the right token, but not one inside the left token.
        """
        parts, rank = self.parts, self.rank
        latest = len(rank)
        while True:
            across = rank.get((left, right))
            if across is not None and across < latest:
                return False
            one, two = parts.get(left), parts.get(right)
            if one is None and two is None:
                return True
            if two is None or (one is not None and one[2] > two[2]):
                left, latest = one[1], one[2]
            else:
                right, latest = two[0], two[2] + 1

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers; words in sorted order take the least time."""
        step, fall, ending, fitting = self.step, self.fall, self.ending, self.fitting
        if len(fitting) >= KEPT_PAIRS:
            fitting.clear()
        encoded, before = [], b""
        # Of each prefix: the automaton's state, its last token (-1: not needed so far), and how long that is.
        states, last, size = [0], [-1], [0]
        for word in words:
            same = 0
            for one, other in zip(word, before):
                if one != other:
                    break
                same += 1
            before = word
            del states[same + 1:], last[same + 1:], size[same + 1:]
            state = states[-1]
            for byte in word[same:]:
                while state and byte not in step[state]:
                    state = fall[state]
                state = step[state].get(byte, 0)
                states.append(state)
            last += [-1] * (len(word) - same)
            size += [0] * (len(word) - same)
            needed = [len(word)]
            while needed:
                end = needed[-1]
                for token, length in ending[states[end]]:
                    if length != end:
                        left = last[end - length]
                        if left < 0:
                            needed.append(end - length)
                            break
                        pair = left << 32 | token
                        fits = fitting.get(pair)
                        if fits is None:
                            fits = fitting[pair] = self.fits(left, token)
                        if not fits:
                            continue
                    last[end], size[end] = token, length
                    needed.pop()
                    break
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= size[end]
            encoded.append(array("I", ids[::-1]).tobytes())
        return encoded


class Encoder:
    """Encodes and decodes texts, and remembers encoded words; which ones it forgets changes no result.

    Each task builds its own, as one kept in an idle worker would take memory from the tasks of other steps.
    """

    def __init__(self, source: str) -> None:
        self.vocabulary = Vocabulary(source)
        self.words = regex.compile(WORDS)
        special = "|".join(map(regex.escape, sorted(self.vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of a text; a special token's text is one word, and no other word is equal to it."""
        if self.special is None or not self.special.search(text):
            return self.words.findall(text)
        return [word for i, part in enumerate(self.special.split(text)) for word in ([part] if i % 2 else self.words.findall(part))]

    def learn(self, words: set[str]) -> None:
        """Have the ids of all these words in ``known``."""
        if len(self.known) >= KEPT_WORDS:
            self.older, self.known = self.known, {}
        known, older, special = self.known, self.older, self.vocabulary.special
        new = []
        for word in words.difference(known):
            if word in older:
                known[word] = older[word]
            elif word in special:
                known[word] = special[word].to_bytes(4, "little")
            else:
                new.append(word)
        new.sort()
        known.update(zip(new, self.vocabulary.encode_words([word.encode() for word in new]), strict=True))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; a special token's text becomes that token."""
        parts = [self.split(text) for text in texts]
        words = set().union(*parts)
        self.learn(words)
        encoded = [b"".join(map(self.known.__getitem__, own)) for own in parts]
        for word in words:
            if len(word) > LONG_WORD:
                del self.known[word]
        return encoded

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.vocabulary.bytes.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; the driver reads it and sends it to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` plus ``token_ids``, the ids of each whole text; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> GroupWork:
        encode_all = Encoder(shared.value).encode_all
        return lambda texts: [[memoryview(ids).cast("I").tolist() for ids in encode_all([(t or b"").decode() for t in texts])]]

    return add_text_columns(docs, "token_ids array<int>", start, text)


def token_digests(docs: DataFrame, vocabulary: str, text: str = "text", with_ids: bool = False) -> DataFrame:
    """``docs`` plus the token count and digests of the ids and of the text decoded from them.

    The ids are hashed as little-endian unsigned 32-bit numbers, the text as
    UTF-8.  A null text counts as empty.  ``with_ids`` adds ``token_ids`` from
    the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> GroupWork:
        own = Encoder(shared.value)

        def work(texts: list[bytes | None]) -> list[list]:
            ids = own.encode_all([(text or b"").decode() for text in texts])
            columns = [[len(i) // 4 for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                       [hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids]]
            return [*columns, [memoryview(i).cast("I").tolist() for i in ids]] if with_ids else columns

        return work

    ddl = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_text_columns(docs, ddl + ", token_ids array<int>" * with_ids, start, text)
