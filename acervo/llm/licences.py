"""Find licence notices in texts with a suffix automaton of known wordings.

All wordings share one generalised suffix automaton over words. A text streams through
it once: after each word, the automaton knows the longest run of words ending there
that occurs in any wording (the matching statistics). Long matches of the same wording
are chained, so that a notice with changed, missing or added words is still one span,
and a span counts if it covers enough of its wording. Whole wordings, and short phrases
that name a licence, are also found inside longer matches: each state knows which of
them its runs end with.

The automaton has at most two states for each word of the wordings, so it goes to every
task; texts are scanned where they lie, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.licence_notices import NOTICES, PHRASES
from acervo.llm.words import split_blocks, split_words

#: Words that a match needs to be chained.
MATCH_WORDS = 3
#: Words that may lie between two matches of one span.
GAP_WORDS = 8
#: Share of a wording's words that a span must cover.
COVERED = 0.75


def _hashes(texts: Sequence[str]) -> list[list[int]]:
    words = split_words(pa.array(texts, pa.string()), lower=True, punctuation=False, controls=False)
    return [words.hashes[a:b].tolist() for a, b in zip(words.first, words.first[1:])]


@dataclass
class LicenceAutomaton:
    """States are numbered from 0, the empty run; words are numbered by their place in ``vocabulary``."""

    vocabulary: np.ndarray  #: sorted hashes of all words in the wordings
    labels: list[str]  #: of the wordings: all notices, then all phrases
    sizes: list[int]  #: words in each wording
    notices: int  #: how many of the wordings are notices
    following: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [0])  #: the state of the longest suffix that occurs elsewhere too
    longest: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, list[int]]] = field(default_factory=lambda: [{}])  #: by wording, where runs of the state end in it
    endings: list[list[int]] = field(default_factory=lambda: [[]])  #: wordings that runs of the state end with

    def _state(self, longest: int, following: dict[int, int], link: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append({})
        self.endings.append([])
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly the runs that follow ``before`` with ``word``, set apart from longer ones if need be."""
        old = self.following[before][word]
        if self.longest[old] == self.longest[before] + 1:
            return old
        new = self._state(self.longest[before] + 1, dict(self.following[old]), self.link[old])
        self.link[old] = new
        while self.following[before].get(word) == old:
            self.following[before][word] = new
            if not before:
                break
            before = self.link[before]
        return new

    def _extend(self, last: int, word: int) -> int:
        """The state after one more word of a wording."""
        if word in self.following[last]:
            return self._split(last, word)
        new, at = self._state(self.longest[last] + 1, {}, 0), last
        while word not in self.following[at]:
            self.following[at][word] = new
            if not at:
                return new
            at = self.link[at]
        self.link[new] = self._split(at, word)
        return new

    def walk(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.following[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.following[state]:
                state, length = self.following[state][word], length + 1
            yield state, length


def build_automaton(notices: Sequence[tuple[str, str]] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES) -> LicenceAutomaton:
    """The automaton of ``(label, text)`` pairs; phrases are found wherever they occur, notices by their spans."""
    wordings = _hashes([text for _, text in (*notices, *phrases)])
    vocabulary = np.array(sorted({word for words in wordings for word in words}), np.uint64)
    wordings = [np.searchsorted(vocabulary, np.array(words, np.uint64)).tolist() for words in wordings]
    automaton = LicenceAutomaton(vocabulary, [label for label, _ in (*notices, *phrases)], list(map(len, wordings)), len(notices))
    for words in wordings:
        last = 0
        for word in words:
            last = automaton._extend(last, word)
    for number, words in enumerate(wordings[: len(notices)]):
        for end, (state, _) in enumerate(automaton.walk(words), 1):
            while state:
                automaton.ends[state].setdefault(number, []).append(end)
                state = automaton.link[state]
    whole = [list(automaton.walk(words))[-1][0] for words in wordings]
    for state in range(len(automaton.link)):
        above = state
        while above:
            automaton.endings[state] += [number for number, end in enumerate(whole) if end == above]
            above = automaton.link[above]
    return automaton


def _chain(automaton: LicenceAutomaton, matches: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
    """Spans ``label, first, until, share`` of one text's matches ``first, until, state``, given in text order.

    A match continues the span of its wording if it lies further on in both, at most
    ``GAP_WORDS`` behind; what overlaps counts once. Otherwise it starts a new span.
    """
    open_: dict[int, tuple[int, int, int, int]] = {}

    def close(number: int) -> Iterator[tuple[str, int, int, float]]:
        first, until, _, covered = open_.pop(number)
        if covered >= COVERED * automaton.sizes[number]:
            yield automaton.labels[number], first, until, covered / automaton.sizes[number]

    for first, until, state in matches:
        for number, ends in automaton.ends[state].items():
            if number in open_:
                begun, last, place, covered = open_[number]
                fresh = until - max(first, last)  # words that the span doesn't cover yet
                end = next((end for end in ends if end - fresh >= place), None)
                if fresh > 0 and end and first - last <= GAP_WORDS:
                    open_[number] = (begun, until, end, covered + fresh)
                    continue
                yield from close(number)
            open_[number] = (first, until, ends[0], until - first)
    for number in list(open_):
        yield from close(number)


def scan(docs: DataFrame, automaton: LicenceAutomaton, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``phrases`` and ``spans`` to each row and leave its text out.

    Words are runs of letters and digits, where all characters beyond ASCII count as
    letters and A-Z as a-z. ``phrases`` lists all places of phrases as ``label, first``;
    ``spans`` the notices as ``label, first, until, share``, counted in words from 0,
    where ``share`` says how much of the wording is there. A null or empty text has no
    words and empty lists. Each row stands for itself, so repeated rows give equal
    results; columns of ``docs`` with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    kept = [name for name in docs.columns if name not in (text, "n_words", "phrases", "spans")]
    places = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
    covers = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("until", pa.int64()), ("share", pa.float64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        least = min([MATCH_WORDS, *automaton.sizes])
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            named, spans = [[] for _ in range(len(batch))], [set() for _ in range(len(batch))]
            for begin, end in split_blocks(batch[text]):
                words = split_words(batch[text][begin:end], lower=True, punctuation=False, controls=False)
                sizes[begin:end] = np.diff(words.first)
                place = np.searchsorted(automaton.vocabulary, words.hashes)
                known = np.append(automaton.vocabulary, np.uint64(0))[place] == words.hashes
                # A word that no wording holds ends every match, so runs of known words are read by themselves.
                change = np.ones(len(known) + 1, bool)
                change[1:-1] = known[1:] != known[:-1]
                change[words.first] = True
                edges = np.flatnonzero(change)
                runs = np.flatnonzero((np.diff(edges) >= least) & known[edges[:-1]]) if len(known) else []
                owners = np.searchsorted(words.first, edges[runs], "right") - 1
                matches: dict[int, list] = {}
                for owner, a, b in zip(owners.tolist(), edges[runs].tolist(), edges[np.add(runs, 1)].tolist() if len(runs) else []):
                    offset, state, length = a - int(words.first[owner]), 0, 0
                    for at, (state_now, length_now) in enumerate(automaton.walk(place[a:b].tolist()), offset):
                        if length >= MATCH_WORDS and length_now <= length:
                            matches.setdefault(owner, []).append((at - length, at, state))
                        state, length = state_now, length_now
                        for number in automaton.endings[state]:
                            label, first = automaton.labels[number], at + 1 - automaton.sizes[number]
                            if length < automaton.sizes[number]:
                                continue
                            if number < automaton.notices:
                                spans[begin + owner].add((label, first, at + 1, 1.0))
                            else:
                                named[begin + owner].append({"label": label, "first": first})
                    if length >= MATCH_WORDS:
                        matches.setdefault(owner, []).append((offset + b - a - length, offset + b - a, state))
                for owner, found in matches.items():
                    spans[begin + owner].update(_chain(automaton, found))
            spans = [[dict(zip(("label", "first", "until", "share"), span)) for span in sorted(found, key=lambda span: span[1:])] for found in spans]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), pa.array(sizes), pa.array(named, places), pa.array(spans, covers)],
                [*kept, "n_words", "phrases", "spans"],
            )

    schema = docs.select(
        *kept, F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<struct<label:string,first:long>>").alias("phrases"),
        F.lit(None).cast("array<struct<label:string,first:long,until:long,share:double>>").alias("spans"),
    ).schema
    return docs.select(*kept, text).mapInArrow(read, schema)
