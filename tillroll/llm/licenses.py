"""Licences that texts name, by notice phrases and identifier tags.

One Aho-Corasick automaton looks for all phrases at once in the text's words.  Where it finds an
identifier tag, the licence expression after it is parsed by the shunting-yard algorithm and
evaluated: which licences it names, and whether it can be met by permissive licences alone.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import per_text, plain_words

#: Phrases whose places are counted.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: More phrases that name a licence.
OTHER_NOTICES = {
    "gnu general public license version 2": "gpl-2", "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause",
    "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0 1 0 universal": "cc0", "all rights reserved": "all-rights-reserved"}
TAG = "spdx license identifier"
#: Licences without copyleft or limits on use.
PERMISSIVE = frozenset({"mit", "apache-2", "bsd-2-clause", "bsd-3-clause", "isc", "cc0", "cc-by", "unlicense", "zlib"})

#: Confidence in a document's licence: a machine-readable tag is certain, a notice may quote another work.
TAG_SCORE, NOTICE_SCORE = 1.0, 0.9

#: Families of licence identifiers.  A version and ``-only``, ``-or-later`` or ``+`` may follow.
FAMILIES = (
    "0bsd afl agpl apache apsl artistic blueoak bsd bsl busl cc-by cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd cc-by-sa "
    "cc0 cddl cecill cpl curl ecl efl elastic epl eupl fsfap ftl gfdl gpl hpnd ijg intel ipl isc json lgpl libpng lppl "
    "mit mit-0 mpl ms-pl ms-rl mulanpsl ncsa ofl openssl osl php pddl postgresql psf python qpl ruby sspl tcl unicode "
    "unlicense upl vim w3c wtfpl x11 zlib zpl").split()
#: A listed licence, a licence that a document defines itself, or an exception to a licence.
_KNOWN = re.compile(rf"(?i)(?:{'|'.join(sorted(FAMILIES, key=len, reverse=True))})"
                    r"(?:-[\d.]+)?(?:-clause)?(?:-only|-or-later|\+)?|(?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
_EXCEPTION = re.compile(r"(?i)[a-z0-9.+-]*-(?:exception|note)[a-z0-9.+-]*")
_TAG_START = re.compile(r"(?i)spdx-license-identifier:")
_PART = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+:-]+)")
_BINDS = {"or": 1, "and": 2, "with": 3}

FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
          "labels": "string", "score": "double", "permissive": "boolean"}


def license_label(identifier: str) -> str:
    """``GPL-3.0-or-later`` becomes ``gpl-3``, ``CC-BY-NC-4.0`` ``cc-by-nc``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-[\d.]+$", "", label) if label.startswith("cc") else re.sub(r"(\.0)+$", "", label)


def expression_at(text: str, at: int) -> tuple[list[str], int]:
    """The parts of the longest complete licence expression from ``at`` on, and where it ends.

    Reading stops at the first part that does not fit, so text behind an expression costs nothing.
    """
    parts, whole, end, depth, operand_next = [], 0, at, 0, True
    while match := _PART.match(text, at):
        part, word = match[1], match[1].lower()
        if operand_next and part == "(" and parts[-1:] != ["with"]:
            depth += 1
        elif operand_next and (_EXCEPTION if parts[-1:] == ["with"] else _KNOWN).fullmatch(part):
            operand_next = False
        elif not operand_next and part == ")" and depth:
            depth -= 1
        elif not operand_next and word in _BINDS:
            operand_next = True
        else:
            break
        at = match.end()
        parts.append(word if word in _BINDS else part)
        if not operand_next and not depth:
            whole, end = len(parts), at
    return parts[:whole], end


def postfix(parts: list[str]) -> list[str]:
    """The parts of a complete expression with each operator after its operands."""
    out, waiting = [], []
    for part in parts:
        if part == "(":
            waiting.append(part)
        elif part == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        elif part in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[part]:
                out.append(waiting.pop())
            waiting.append(part)
        else:
            out.append(part)
    return out + waiting[::-1]


def evaluate(parts: list[str]) -> tuple[set[str], bool]:
    """The licences a complete expression names, and whether permissive ones suffice.

    An exception after ``WITH`` only adds permissions, so its licence decides.
    """
    held: list[tuple[set[str], bool]] = []
    for part in postfix(parts):
        if part not in _BINDS:
            label = license_label(part)
            held.append(({label}, label in PERMISSIVE))
            continue
        (right, right_ok), (left, left_ok) = held.pop(), held.pop()
        if part != "with":
            left |= right
            left_ok = left_ok or right_ok if part == "or" else left_ok and right_ok
        held.append((left, left_ok))
    return held[0]


def tagged_expressions(text: str) -> list[tuple[set[str], bool]]:
    """What the tags in a text say; tags without a known licence say nothing."""
    found = (expression_at(text, tag.end())[0] for tag in _TAG_START.finditer(text))
    return [evaluate(parts) for parts in found if parts]


def scanner():
    """A function from a text to its ``FIELDS``."""
    automaton = ahocorasick.Automaton()
    for phrase in {**NOTICES, **OTHER_NOTICES, TAG: None}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: str | None) -> tuple:
        words = plain_words(text)
        line = b" ".join([b"", *words, b""]).decode("latin-1")
        places, labels, tagged = [], set(), False
        for end, phrase in automaton.iter(line):
            if phrase in NOTICES:
                places.append((end - len(phrase) - 1, NOTICES[phrase]))
            elif phrase == TAG:
                tagged = True
            else:
                labels.add(OTHER_NOTICES[phrase])
        base = {label for _, label in places}
        labels |= base
        expressions = tagged_expressions(text) if tagged else []
        permissive = all(x in PERMISSIVE for x in labels) and all(ok for _, ok in expressions)
        score = TAG_SCORE if expressions else NOTICE_SCORE if labels else 0.0
        labels = labels.union(*(names for names, _ in expressions))
        first, last = (line.count(" ", 0, f(places)[0]) for f in (min, max)) if places else (None, None)
        return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score,
                permissive if labels else None)

    return scan


def license_scan(docs: DataFrame) -> DataFrame:
    """Every document's ``doc_id`` and ``FIELDS``; needs ``doc_id, text``.

    NULL and empty texts have no words and no labels.  ``permissive`` is NULL without a licence.
    """
    return (docs.select("doc_id", per_text(scanner, FIELDS)(F.col("text")).alias("scan"))
            .select("doc_id", "scan.*"))
