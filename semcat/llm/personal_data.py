"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with their checks (digit counts, Luhn) always count. Looser
candidates, such as phone numbers without a country code or written-out e-mail
addresses, are decided by weak supervision: a pattern labeler, a gazetteer
labeler and a context labeler vote on every candidate of the corpus, expectation
maximisation estimates how reliable each of them is on each kind of data, and a
span classifier is trained on the resulting probabilities. Besides the votes it
sees the text around a span: the word before it and the character after it.
Only counts of equal candidates reach the driver, whatever the size of the
corpus: words are put into ``WORD_GROUPS`` groups, which leaves at most 69,120
different candidates, and far fewer in practice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from semcat.llm.fitting import fit_logistic

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WRITTEN_EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{1,63}){1,4}\b")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -][0-9]{3,5}(?![0-9.-])")
#: Words that announce each kind, in English, German, French and Spanish.
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|mail|contact|kontakt|correo|courriel|write to)\b", re.I),
    "ip": re.compile(r"\b(ip|host|server|serveur|servidor|address|adresse|login)\b", re.I),
    "card": re.compile(r"\b(card|visa|mastercard|amex|karte|carte|tarjeta|payment)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|fax|mobile|telefon|anruf|téléphone|appel|teléfono|llame)\b", re.I),
}
#: Words that announce numbers of another sort, in the same languages.
OTHER_NUMBERS = re.compile(r"\b(order|invoice|part|version|isbn|item|article|page|total|serial|bestellung|rechnung|artikel"
                           r"|seite|commande|facture|pedido|factura|página)\b", re.I)
#: Generic top-level domains in common use. Every ending of two letters counts as a country's.
DOMAINS = frozenset("com org net edu gov mil int info biz name pro mobi jobs travel museum aero coop asia cat tel post "
                    "app dev cloud online shop site store tech xyz blog example".split())
#: The country calling codes in use, by their first digits.
CALLING_CODE = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
                          "|(?:2[1-69]|3[578]|42|5[09]|6[789]|8[0578]|9[679])[0-9]")
#: Numbers without a country code: with the leading 0 of most countries, or by the North American plan.
NATIONAL_NUMBER = re.compile("0[1-9][0-9]{7,10}|[2-9][0-8][0-9][2-9][0-9]{6}")
#: Lengths and first digits of payment cards, by issuer.
CARD_NUMBER = re.compile(
    "4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})"  # Visa
    "|(?:5[1-5]|2[2-7])[0-9]{14}"  # Mastercard
    "|3[47][0-9]{13}"  # American Express
    "|3(?:0[0-5]|[689][0-9])[0-9]{11,16}"  # Diners Club
    "|35[0-9]{14}"  # JCB
    "|6(?:011|4[4-9][0-9]|5[0-9]{2})[0-9]{12,15}"  # Discover
    "|62[0-9]{14,17}"  # UnionPay
    "|(?:5[0678]|6[0-9])[0-9]{10,17}")  # Maestro
LAST_WORD = re.compile(r"([^\W\d_]+)\W*$")
WORD_GROUPS = 32
#: How many votes the rates over all kinds count for in those of one kind.
SHARED_VOTES = 10
CONTEXT_CHARS = 40
ABSTAIN, NO, YES = 0, 1, 2
CANDIDATE = ("kind", "pattern", "gazetteer", "context", "size", "word", "follows")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at)
        while domain and start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", at + 1)


def valid(kind: str, value: str) -> bool:
    """The check behind each strict pattern."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    digits = _digits(value)
    return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def strict_matches(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of the strict patterns, by kind and place: those that pass their checks, and those that fail."""
    found = list(_emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text)]
    passed = [valid(kind, text[a:b]) for kind, a, b in found]
    return [s for s, ok in zip(found, passed) if ok], [s for s, ok in zip(found, passed) if not ok]


def clear_of(found: list[Span], taken: list[Span]) -> list[Span]:
    """The spans of ``found`` that overlap none of ``taken``."""
    starts, ends = [], []
    for _, a, b in sorted(taken, key=lambda s: s[1]):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    before = ((s, bisect_left(starts, s[2]) - 1) for s in found)
    return [s for s, i in before if i < 0 or ends[i] <= s[1]]


def likeliest(scored: list[tuple[float, Span]]) -> list[Span]:
    """The spans with the highest scores that do not overlap each other; of equal scores, the longest counts first."""
    starts, chosen = [], []
    for _, _, s in sorted(((score, s[2] - s[1], s) for score, s in scored), reverse=True):
        i = bisect_left(starts, s[2])
        if not i or chosen[i - 1][2] <= s[1]:
            starts.insert(i, s[1])
            chosen.insert(i, s)
    return chosen


def loose_matches(text: str, strict: list[Span]) -> list[Span]:
    """Candidates that the strict patterns miss and that overlap none of their matches."""
    found = [(kind, *m.span()) for kind, pattern, sign in (("email", WRITTEN_EMAIL, "at"), ("phone", LOCAL_PHONE, None))
             if sign is None or sign + "]" in text or sign + ")" in text for m in pattern.finditer(text)]
    return clear_of(found, strict)


def failed_candidates(text: str, failed: list[Span], strict: list[Span]) -> list[Span]:
    """Strict matches that fail their check, and the shorter spans inside them that pass it, clear of all ``strict`` ones.

    A phone number may be followed by other numbers, such as a date, whose parts
    stay together; a card number may be surrounded by them. Numbers with fewer digits than any card are no candidates for cards.
    """
    found = []
    for kind, start, end in failed:
        groups = [m.span() for m in re.finditer("[0-9]+", text[start:end])] if kind != "ip" else []
        if kind == "card" and sum(b - a for a, b in groups) < 13:
            continue
        found.append((kind, start, end))
        for i, (a, _) in enumerate(groups if kind == "card" else groups[:1]):
            first, digits = start + a if kind == "card" else start, 0
            for c, d in groups[i:]:
                digits += d - c
                if digits > 19:
                    break
                parted = kind == "phone" and text[start + d:start + d + 1] == "-"
                if (first, start + d) != (start, end) and not parted and valid(kind, text[first:start + d]):
                    found.append((kind, first, start + d))
    return clear_of(found, strict)


def known_number(kind: str, value: str) -> bool:
    """Whether a list of domains, networks, card issuers or calling codes knows the value."""
    digits = _digits(value)
    if kind == "email":
        ending = re.split(r"[^a-z]+", value.lower())[-1]
        return len(ending) == 2 or ending in DOMAINS
    if kind == "ip":
        # 0 and 127 never leave a machine; 224 and above are no single machine's
        return digits[:1] != "0" and value.split(".")[0] != "127" and int(value.split(".")[0][:4]) < 224
    if kind == "card":
        return CARD_NUMBER.fullmatch(digits) is not None
    return (CALLING_CODE.match(digits) if value[0] == "+" else NATIONAL_NUMBER.fullmatch(digits)) is not None


def votes(text: str, span: Span, strict: bool) -> tuple[str, int, int, int, int, int, int]:
    """(kind, pattern vote, gazetteer vote, context vote, size class, group of the word before, character after) of a candidate."""
    kind, start, end = span
    value, near = text[start:end], max(0, start - CONTEXT_CHARS)
    pattern = YES if strict else ABSTAIN if valid(kind, value) else NO
    gazetteer = YES if known_number(kind, value) else NO
    context = YES if CONTEXT[kind].search(text, near, start) else NO if OTHER_NUMBERS.search(text, near, start) else ABSTAIN
    word, after = LAST_WORD.search(text, near, start), text[end:end + 1]
    group = crc32(word[1].lower().encode("utf-8", "replace")) % (WORD_GROUPS - 1) + 1 if word else 0
    follows = 0 if after in ("", "\n") else 1 if after.isspace() else 2 if after.isalpha() else 3 if after.isdigit() else 4
    return kind, pattern, gazetteer, context, min(3, (end - start) // 8), group, follows


def _vote_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            good, bad = strict_matches(text)
            counts.update(votes(text, s, True) for s in good)
            counts.update(votes(text, s, False) for s in [*failed_candidates(text, bad, good), *loose_matches(text, good)])
    rows = [(*k, n) for k, n in counts.items()]
    columns = [pa.array([r[i] for r in rows], pa.int64() if i else pa.string()) for i in range(len(CANDIDATE) + 1)]
    yield pa.RecordBatch.from_arrays(columns, names=[*CANDIDATE, "n"])


def estimate(kinds: np.ndarray, seen: np.ndarray, n: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability that each candidate marks real data, by expectation maximisation.

    ``kinds`` numbers the kinds, ``seen`` has the votes on each candidate and
    ``n`` how often it occurs. Each labeler has its own chances of each vote on
    real and on other candidates of a kind; kinds with few candidates lean on
    the rates over all of them. The first guess is the majority of the votes.
    Where the pattern labeler abstains, only the other two count.
    """
    real = np.clip(0.5 + ((seen == YES).sum(1) - (seen == NO).sum(1)) / (2 * seen.shape[1]), 0.05, 0.95)
    for _ in range(steps):
        chance = np.zeros((2, len(n)))
        for k, weight in enumerate((real * n, (1 - real) * n)):
            chance[k] = np.log(np.bincount(kinds, weight, len(KINDS)) + 1)[kinds]
            for i, labeler in enumerate(seen.T):
                use = weight * ((i > 0) | (labeler != ABSTAIN))
                share = np.bincount(labeler, use, 3) + 0.5
                own = np.bincount(3 * kinds + labeler, use, 3 * len(KINDS)).reshape(-1, 3) + SHARED_VOTES * share / share.sum()
                rates = np.log(own / own.sum(1, keepdims=True))[kinds, labeler]
                chance[k] += np.where((i > 0) | (labeler != ABSTAIN), rates, 0)
        real = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -30, 30)))
    return real


def features(rows: list[tuple]) -> np.ndarray:
    """A classifier's view of candidates: every labeler's vote by kind, the size class and the text around."""
    values = np.array([[KINDS.index(kind), *rest] for kind, *rest in rows], int).reshape(len(rows), len(CANDIDATE))
    kind, sizes = values[:, 0], (len(KINDS), 3 * len(KINDS), 3 * len(KINDS), 3 * len(KINDS), 4, WORD_GROUPS, 5)
    values[:, 1:4] += 3 * kind[:, None]
    return np.concatenate([np.eye(size)[column] for size, column in zip(sizes, values.T)], axis=1)


def train_span_classifier(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Coefficients of the span classifier, learned from all candidates of the documents."""
    seen = (documents.select(F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_vote_counts, "kind string, " + ", ".join(f"{c} long" for c in (*CANDIDATE[1:], "n")))
            .groupBy(*CANDIDATE).agg(F.sum("n").alias("n")).orderBy(*CANDIDATE).toLocalIterator())
    rows = [tuple(r) for r in seen]
    if not rows:
        return np.append(np.zeros(features([]).shape[1]), -1.0)
    n = np.array([r[-1] for r in rows], float)
    kinds = np.array([KINDS.index(r[0]) for r in rows])
    real = estimate(kinds, np.array([r[1:4] for r in rows]), n)
    return fit_logistic(features([r[:-1] for r in rows]), real, weights=np.sqrt(n))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, base, spans) of every document: the strict matches, and these with the accepted candidates.

    Both are lists of (kind, start, end) in code points, by kind, then place. A
    null text has none. One row per input row; other columns are ignored.
    """
    model = train_span_classifier(documents, text_col)
    kind = "array<struct<kind:string,start:int,end:int>>"

    @F.arrow_udf(f"struct<base:{kind},spans:{kind}>")
    def find(text: pa.Array) -> pa.Array:
        out = []
        for t in text:
            t = t.as_py() or ""
            base, failed = strict_matches(t)
            loose = loose_matches(t, base)
            found = [*loose, *failed_candidates(t, failed, base)]
            more = []
            if found:
                scores = features([votes(t, s, False) for s in found]) @ model[:-1] + model[-1]
                # of overlapping parts of failed matches, the likeliest counts, then the longest
                more = likeliest([(x, s) for x, s in zip(scores[len(loose):], found[len(loose):]) if x > 0])
                more += clear_of([s for s, score in zip(loose, scores) if score > 0], more)
            row = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
            out.append({"base": row(base), "spans": row(sorted([*base, *more], key=lambda s: (KINDS.index(s[0]), s[1])))})
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("base", span), ("spans", span)]))

    return documents.select(F.col(id_col), find(F.col(text_col)).alias("_found")).select(id_col, "_found.*")


def mask_personal_data(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
