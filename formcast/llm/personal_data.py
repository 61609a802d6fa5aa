"""Find personal data: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The random field labels runs of words that hold a digit or an at
sign, by the shapes of the words and their neighbours, and adds spans that no
pattern found, such as phone numbers without a country code or two cards in a
row. Such runs are whole sequences: all other words are outside by definition,
so nothing beyond a run's neighbours can change its labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from formcast.llm import crf
from formcast.llm.texts import map_texts, replace_texts

KINDS = ("email", "ip", "card", "phone")
#: Runs of address characters are taken whole, so each is looked at once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (2 * int(c) for c in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = _NOT_DIGIT.sub("", text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every pattern's matches; those that fail its check are dropped."""
    if not _MARK.search(text):
        return []
    spans = [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if is_ip(m[0])]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if is_card(m[0])]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


# Sentences for training, made up for this purpose. Personal data stands in
# braces after its kind; all else is outside.
LABELLED = """
please write to {email anna.lund@mail.example.com} before friday
my address is {email j_smith42@post.example.org}, thanks
contact {email info@shop.example.net} or {email sales@shop.example.net} for prices
send it to <{email kim@example.com}> today
the server {ip 10.14.3.200} did not answer
login from {ip 192.168.0.17} and {ip 172.16.4.9} was refused
host {ip 203.0.113.77}, port 8080
paid with {card 4111111111111111} last week
card number {card 5500 0000 0000 0004} expires 04/27
cards {card 4012888888881881} {card 378282246310005} were both used
she used {card 4111-1111-1111-1111} again
charge {card 6011000990139424}.
call me at {phone +1 (415) 555-0132} tonight
phone {phone +44 20 7946 0958} or {phone +44 20 7946 0321}
our number is {phone (415) 555-0178} after five
ring {phone 415-555-0199}, ask for lee
tel. {phone 030 5550 1234} office hours
mobile: {phone 0151 555 01234}
dial {phone 555-010-4477} for help
fax {phone (020) 7946-0011}.
licensed under cc by-nc 4.0.
the general public license, version 3.
released version 2.14.1 on 2021-03-04
see section 4.2.1 and table 12
the meeting is on 12 may 2020 at 10:30
it cost 1,250.00 dollars in 1998
about 45% of 3000 people said so
token = 9f86d081884c7d659a2feaa0c55ad015
commit 4b825dc642cb6eb9a060e54bf8d69288fbee4904 fixed it
isbn 978-3-16-148410-0 is out of print
order 20210304001 was sent
chapter 7 has 120 pages
pi is 3.14159265358979
room 204 on floor 2
he scored 31 points in 2 games
the 100 m record is 9.58 s
population 1 250 000 in 2010
follow @news and @weather there
meet me @ noon
from 1914 to 1918 and 1939 to 1945
id 123456789012 and id 998877665544
values 12 15 19 22 31 44 58
between 1000 and 2000 units
"""
#: Words with a digit or at sign; tried at the start of a word only, and never gone back over.
_RUN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+")
_WORD = re.compile(r"\S+")
_CORE = re.compile(r"[(+]?[0-9A-Za-z](?:\S*[0-9A-Za-z])?")
_N_FEATURES = 1 << 12
_WINDOW = 40
OUTSIDE = 0


def shape(word: str) -> str:
    """Letters as a, digits as 9 with their number up to 5, marks as they are."""
    word = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 5)}", word)[:24]


def _like_address(word: str) -> bool:
    """Something, an at sign, something, a dot and letters."""
    name, dot, end = word.rpartition(".")
    return bool(dot and re.fullmatch(r"\w+", end)) and "@" in name[1:-1]


def _row(word: str, before: str, after: str) -> list[int]:
    core = _CORE.search(word)
    core = core[0] if core else word
    digits = _NOT_DIGIT.sub("", core)
    plain = re.sub(r"[()+.\x20-]", "", core) == digits
    checks = (is_card(core) and plain, core.count(".") == 3 and bool(_IP.fullmatch(core)) and is_ip(core), _like_address(core))
    values = (
        "bias",
        f"shape {shape(core)}",
        f"digits {min(len(digits), 20) if plain else 'mixed'}",
        f"checks {checks}",
        f"before {shape(before)} {plain}",
        f"after {shape(after)} {plain}",
        f"word before {before.lower().strip('.:,')}",
    )
    return [zlib.crc32(v.encode("utf-8", "surrogatepass")) % _N_FEATURES for v in values]


def _runs(text: str) -> Iterable[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Words, as ranges, and their features, for each run of words with a digit or at sign."""
    for run in _RUN.finditer(text):
        words = [(run.start() + w.start(), run.start() + w.end()) for w in _WORD.finditer(run[0])]
        left = text[max(0, run.start() - _WINDOW) : run.start()].split()
        right = text[run.end() : run.end() + _WINDOW].split()
        names = [left[-1] if left else "", *(text[a:b] for a, b in words), right[0] if right else ""]
        yield words, [_row(names[i], names[i - 1], names[i + 1]) for i in range(1, len(names) - 1)]


def train(labelled: str = LABELLED) -> crf.Chain:
    """Fit the random field to sentences with marked spans, one on each line.

    Each kind has one label for the first word of a span and one for the rest.
    """
    features, labels, lengths = [], [], []
    for line in labelled.strip().splitlines():
        marked, text, at = [], "", 0
        for m in re.finditer(r"\{(\w+) ([^}]*)\}", line):
            text += line[at : m.start()]
            marked.append((len(text), KINDS.index(m[1]), len(text) + len(m[2])))
            text, at = text + m[2], m.end()
        text += line[at:]
        for words, rows in _runs(text):
            kinds = [next(((2 * k + 1 + (a > start)) for start, k, end in marked if a < end and b > start), OUTSIDE) for a, b in words]
            features += rows
            labels += kinds
            lengths.append(len(words))
    return crf.fit(np.array(features), np.array(labels), np.array(lengths), _N_FEATURES, 2 * len(KINDS) + 1, penalty=0.02)


def _learned_spans(texts: list[str], model: crf.Chain) -> list[list[Span]]:
    """Spans that the random field finds in each text."""
    owners, words, features, lengths = [], [], [], []
    for i, text in enumerate(texts):
        if _MARK.search(text):
            for own, rows in _runs(text):
                owners.append(i)
                words.append(own)
                features += rows
                lengths.append(len(own))
    found: list[list[Span]] = [[] for _ in texts]
    if not features:
        return found
    labels = model.decode(np.array(features), np.array(lengths))
    at = 0
    for i, own in zip(owners, words, strict=True):
        span: list[int] | None = None
        for (a, b), label in zip(own, labels[at : at + len(own)].tolist(), strict=True):
            core = _CORE.search(texts[i], a, b)
            if label == OUTSIDE or not core:
                span = None
                continue
            kind, inside = divmod(label - 1, 2)
            if inside and span and span[1] == kind:
                span[2] = core.end()
            else:
                span = [core.start(), kind, core.end()]
                found[i].append(span)
        at += len(own)
    return [[tuple(s) for s in spans] for spans in found]


def _plausible(text: str, span: Span) -> bool:
    """Whether a learned span could be of its kind at all."""
    value = text[span[0] : span[2]]
    digits = len(_NOT_DIGIT.sub("", value))
    return (value.count("@") == 1, digits >= 4 and value.count(".") == 3, is_card(value), 7 <= digits <= 15)[span[1]]


def all_spans(texts: list[str], model: crf.Chain) -> list[list[Span]]:
    """Pattern spans, and learned ones that touch none of them, in order."""
    out = []
    for text, learned in zip(texts, _learned_spans(texts, model), strict=True):
        spans = pattern_spans(text)
        taken = sorted((a, b) for a, _, b in spans)
        starts = [a for a, _ in taken]
        ends = np.maximum.accumulate([b for _, b in taken]) if taken else []
        for span in learned:
            i = np.searchsorted(starts, span[2]) if taken else 0
            if (i == 0 or ends[i - 1] <= span[0]) and _plausible(text, span):
                spans.append(span)
        out.append(sorted(spans))
    return out


def find(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", labelled: str = LABELLED) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, kind, end, in code points) of each whole text.

    ``rank`` is the kind's place in ``KINDS``; ``by_pattern`` tells pattern
    matches from learned spans. Null counts as an empty text, without spans.
    """
    model = train(labelled)

    def make():
        def spans_of(texts):
            texts = texts.to_pylist()
            rows = []
            for text, spans in zip(texts, all_spans(texts, model), strict=True):
                exact = set(pattern_spans(text)) if spans else ()
                rows.append([{"start": a, "rank": k, "kind": KINDS[k], "end": b, "by_pattern": (a, k, b) in exact} for a, k, b in spans])
            return [rows]

        return spans_of

    return map_texts(docs, make, "spans array<struct<start:long,rank:int,kind:string,end:long,by_pattern:boolean>>", text, doc_id)


def masked(docs: DataFrame, text: str = "text", labelled: str = LABELLED) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets.

    Null texts become empty.
    """
    model = train(labelled)

    def mask(texts: list[str]) -> list[str]:
        out = []
        for text, spans in zip(texts, all_spans(texts, model), strict=True):
            parts, at = [], 0
            for start, kind, end in spans:
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]))
        return out

    return replace_texts(docs, lambda: mask, text)
