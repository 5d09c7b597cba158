"""Licence texts and notices found in documents by matching statistics.

All known licence phrases and texts are joined in one generalised suffix
automaton over word numbers. A document streams through it once; at each word
the automaton holds the longest run of words, ending there, that occurs in any
licence. A phrase ends wherever that run has it as a suffix. Long runs are
chained, in order and with small gaps, into spans that cover most of a licence
text, so reworded or re-wrapped licences are found too. A span must hold the
words that tell its licence from similar ones; of spans that overlap, only the
best covered one counts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.licence_texts import PHRASES, TELLING, TEXTS
from tickerlake.llm.texts import map_rows, text_bytes

# Bytes to bytes: ASCII capitals to small letters, digits and everything
# outside ASCII kept, all else to spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)

SPANS_SCHEMA = (
    "doc_id long, n_words long, "
    "phrases array<struct<label: string, start: long, stop: long>>, "
    "texts array<struct<label: string, start: long, stop: long, covered: double>>"
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@dataclass
class Run:
    """Matched runs of one licence text, chained so far."""

    start: int
    stop: int
    licence_stop: int
    covered: int


@dataclass
class LicenceAutomaton:
    phrases: dict[str, str]
    texts: list[tuple[str, str]]
    telling: dict[str, str] = field(default_factory=dict)
    min_run: int = 4
    max_gap: int = 12
    min_cover: float = 0.75
    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.tells = {label: re.compile(pattern.encode()) for label, pattern in self.telling.items()}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.sizes, ends = [], {}
        whole_ends: dict[int, list[tuple[str, int, bool]]] = {}
        for label, phrase in [(v, k) for k, v in self.phrases.items()] + self.texts:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(phrase.encode())]
            state, k = 0, len(self.sizes)
            for at, number in enumerate(numbers, 1):
                state = self._extend(state, number)
                if k >= len(self.phrases):
                    ends.setdefault(state, []).append((k, at))
            self.sizes.append((label, len(numbers)))
        # The state of a whole phrase or text is looked up once the automaton is
        # complete: later texts may have split it off.
        for k, phrase in enumerate([*self.phrases, *[text for _, text in self.texts]]):
            state = 0
            for word in words_of(phrase.encode()):
                state = self.step[state][self.vocabulary[word]]
            whole_ends.setdefault(state, []).append((*self.sizes[k], k < len(self.phrases)))
        # Whatever ends at a state also ends at all that have it as a suffix,
        # and a state ends wherever a longer one of its suffix tree does.
        self.suffixes: list[list[tuple[str, int, bool]]] = [[] for _ in self.step]
        by_length = sorted(range(1, len(self.step)), key=self.length.__getitem__)
        for state in by_length:
            self.suffixes[state] = self.suffixes[self.link[state]] + whole_ends.get(state, [])
        self.places: list[list[tuple[int, int]]] = [ends.get(s, []) for s in range(len(self.step))]
        for state in reversed(by_length):
            if self.link[state]:
                self.places[self.link[state]] = self.places[self.link[state]] + self.places[state]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, number: int) -> int:
        """The state of exactly the longest word run of ``state`` and ``number``."""
        target = self.step[state][number]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(number) == target:
            self.step[state][number] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, number: int) -> int:
        if number in self.step[last]:
            return self._split(last, number)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and number not in self.step[last]:
            self.step[last][number] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, number)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        """Phrase places and covered licence spans of one text."""
        phrases, whole, runs = [], [], []
        step, link, length, suffixes = self.step, self.link, self.length, self.suffixes
        state = matched = 0
        for at, number in enumerate(map(self.vocabulary.get, words)):
            if number is None:
                if matched:
                    if matched >= self.min_run:
                        runs.append((at - matched, at, state))
                    state = matched = 0
                continue
            if number not in step[state]:
                if matched >= self.min_run:
                    runs.append((at - matched, at, state))
                while state and number not in step[state]:
                    state = link[state]
                    matched = length[state]
            state = step[state].get(number, 0)
            matched = matched + 1 if state else 0
            for label, size, is_phrase in suffixes[state]:
                if size <= matched and is_phrase:
                    phrases.append({"label": label, "start": at + 1 - size, "stop": at + 1})
                elif size <= matched:
                    # A longer run of another text would hide it from the chains.
                    whole.append({"label": label, "start": at + 1 - size, "stop": at + 1, "covered": 1.0})
        if matched >= self.min_run:
            runs.append((len(words) - matched, len(words), state))
        return phrases, self._best(whole + self._chain(runs), words) if whole or runs else []

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Join runs of the same licence text; a run extends the best chain before it."""
        chains: dict[int, list[Run]] = {}
        found: dict[tuple[int, int], Run] = {}
        for start, stop, state in runs:
            for k, licence_stop in self.places[state]:
                size = stop - start
                best = Run(start, stop, licence_stop, size)
                near = chains[k] = [c for c in chains.get(k, []) if start - c.stop <= self.max_gap]
                for c in near:
                    new = min(size, stop - c.stop, licence_stop - c.licence_stop)
                    skipped = licence_stop - new - c.licence_stop
                    if new > 0 and skipped <= self.max_gap and c.covered + new > best.covered:
                        best = Run(c.start, stop, licence_stop, c.covered + new)
                near.append(best)
                if best.covered >= self.min_cover * self.sizes[k][1]:
                    kept = found.get((k, best.start))
                    if kept is None or kept.covered < best.covered:
                        found[k, best.start] = best
        return [
            {"label": self.sizes[k][0], "start": c.start, "stop": c.stop, "covered": min(1.0, c.covered / self.sizes[k][1])}
            for (k, _), c in found.items()
        ]

    def _best(self, spans: list[dict], words: list[bytes]) -> list[dict]:
        """The spans that hold their telling words and overlap no better covered one."""
        kept: list[dict] = []
        for s in sorted(spans, key=lambda s: (-s["covered"], s["start"] - s["stop"], s["start"], s["label"])):
            if any(s["start"] < k["stop"] and k["start"] < s["stop"] for k in kept):
                continue
            # The next words may say that it is another licence.
            tells = self.tells.get(s["label"])
            if tells is None or tells.search(b" ".join(words[s["start"] : s["stop"] + 3])):
                kept.append(s)
        return sorted(kept, key=lambda s: s["start"])


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    texts: list[tuple[str, str]] = TEXTS,
    telling: dict[str, str] = TELLING,
) -> DataFrame:
    """One row per document: its words, licence phrases and covered licence texts.

    Places count words from 0, ``stop`` excluded; ``covered`` is the share of
    the licence text's words that the span holds. ``telling`` maps labels to
    patterns that the words of their spans, parted by single spaces, must fit. Null and empty texts give no
    words and no spans; repeated rows are judged one by one; other columns of
    ``docs`` are not read.
    """
    automaton = LicenceAutomaton(phrases, texts, telling)
    schema = pa.schema([
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))),
        ("texts", pa.list_(pa.struct([
            ("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("covered", pa.float64())
        ]))),
    ])

    def scan(columns: list) -> pa.RecordBatch:
        sizes, phrase_lists, text_lists = [], [], []
        for text in columns[1].to_pylist():
            words = words_of(text)
            found = automaton.scan(words)
            sizes.append(len(words))
            phrase_lists.append(found[0])
            text_lists.append(found[1])
        return pa.RecordBatch.from_arrays(
            [columns[0], pa.array(sizes, pa.int64()), pa.array(phrase_lists, schema.types[2]), pa.array(text_lists, schema.types[3])],
            schema=schema,
        )

    return map_rows(text_bytes(docs), scan, SPANS_SCHEMA)
