"""Personal data in texts: e-mail and IP addresses, card and phone numbers, bank accounts, national ids and credentials.

Strict patterns give the base spans, which always stay.  Looser patterns propose
further spans, and several labelers vote on every proposal: its form, a
gazetteer of known beginnings and endings, and the words before it.  How far
each labeler can be trusted is estimated by expectation maximisation from how
they agree over the whole corpus; the resulting labels train a logistic span
classifier, which decides on the loose proposals.

Texts are scanned once by DataFrame functions.  Only the counts of the distinct
combinations of votes and features, of which there are a few hundred at most,
reach the fitting code.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Kinds that are only ever proposed.
PROPOSED_KINDS = ("account", "national_id", "secret")

# Possessive repeats and the look-behind only spare attempts that can't match: a failed run of characters is not tried
# again from its second character on.  The card pattern leaves out numbers of fewer than 13 digits, which are never valid.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain before a pattern is tried at all.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Spelled-out addresses, phone numbers without a country code, international account numbers, US social security
#: numbers, and long runs of letters and digits as in keys, tokens and passwords.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,4}\)|0[0-9]{1,3})(?:[\x20.-][0-9]{2,4}){2,5}(?![0-9])",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{12,}+={0,2}",
}
LOOSE_NEEDED = {"email": "at", "phone": "", "account": "", "national_id": "-", "secret": ""}

GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|io|info|eu|de|fr|es|it|uk|lu|be|ch)$",
    "phone": r"^(?:\(?0[1-9]|\([2-9][0-9]{2}\)|\+(?:1|3[0-9]|4[0-9]|352|353)(?![0-9]{9}))",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "ip": r"^(?:10|127|172|192|[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "account": r"^(?:AT|BE|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IT|LT|LU|LV|MT|NL|NO|PL|PT|RO|SE|SI|SK)",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    # Published beginnings of access keys and tokens of widely used services, and of signed web tokens.
    "secret": r"^(?:A(?:KIA|SIA)[0-9A-Z]{16}$|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ)",
}
CONTEXT = (r"(?i)(?:e-?mail|contact|write to|reach|phone|tel|t[ée]l[ée]phone|telefon|tel[ée]fono|call|mobile|fax|handy|"
           r"card|carte|karte|tarjeta|visa|ip|address|server|host|iban|account|konto|compte|cuenta|ssn|social security)"
           r"\W{0,4}(?:\w{1,10}\W{1,3})?$")
AGAINST = r"(?i)(?:version|isbn|order|invoice|ref|no|id|page|date|token|key|hash)\W{0,4}$"
#: What stands before credentials, and before other long runs of letters and digits.
SECRET_CONTEXT = r"(?i)(?:token|passw(?:or)?d|passwort|pwd|secret|credentials?|api[ _-]?key|access[ _-]?key|private[ _-]?key|bearer)\W{0,5}$"
SECRET_AGAINST = r"(?i)(?:commit|revision|sha-?[0-9]{0,3}|md5|checksum|digest|hash|etag|uuid|version|file|image|/|\.|#)\W{0,4}$"
CONTEXT_CHARS = 24
#: Loose proposals count as personal data from this probability on.
LEAST_PROBABILITY = 0.9
VOTERS = 4
#: Weight of what is assumed of the labelers, as a share of all spans.
PRIOR_SHARE = 0.02

_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


def _spans(text: Column, kind: str, pattern: str, needed: str) -> Column:
    """The leftmost matches of a pattern that don't overlap, with places in code points and the text before each."""
    # One element holds both arrays, so that each is computed once.
    both = F.array(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"),
                            F.split(text, pattern, -1).alias("gaps")))

    def walk(x: Column) -> Column:
        def add(a: Column, i: Column) -> Column:
            gap, match = F.get(x["gaps"], i), F.get(x["matches"], i)
            start = a["at"] + F.length(gap)
            end = start + F.length(match)
            span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match.alias("value"),
                            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))
            return F.struct(end.alias("at"), F.concat(a["found"], F.array(span)).alias("found"))

        none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("found"))
        steps = F.when(F.size(x["matches"]) > 0, F.sequence(F.lit(0), F.size(x["matches"]) - 1)).otherwise(
            F.array().cast("array<int>"))
        return F.aggregate(steps, none, add, lambda a: a["found"])

    found = F.get(F.transform(both, walk), F.lit(0))
    return F.when(F.contains(text, F.lit(needed)), found).otherwise(F.array().cast(_SPAN)) if needed else found


def _valid(span: Column) -> Column:
    """The checks that a strict match must pass."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(span["kind"] == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _account_check(value: Column) -> Column:
    """Whether an account number has the right check digits: read as a number, it leaves 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    digit = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(signs, F.lit(0), lambda rest, c: F.when(
        c == "", rest).otherwise((rest * F.when(digit(c) > 9, 100).otherwise(10) + digit(c)) % 97).cast("int")) == 1


def candidate_spans(docs: DataFrame) -> DataFrame:
    """doc_id, base (valid strict matches) and loose (proposals that overlap none of them nor each other), one row per input row."""
    text = F.coalesce("text", F.lit(""))
    strict = F.concat(*(_spans(F.col("t"), k, STRICT[k], NEEDED[k]) for k in KINDS))
    loose = F.concat(*(_spans(F.col("t"), k, LOOSE[k], LOOSE_NEEDED[k]) for k in LOOSE))
    found = docs.select("doc_id", text.alias("t")).select("doc_id", F.filter(strict, _valid).alias("base"), loose.alias("loose"))
    apart = lambda s, spans: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    free = found.select("doc_id", "base", F.filter("loose", lambda s: apart(s, F.col("base"))).alias("loose"))
    # Credentials are the least specific proposals and give way to all others.
    secret = lambda s: s["kind"] == "secret"
    return free.select("doc_id", "base", F.filter("loose", lambda s: ~secret(s) | apart(
        s, F.filter("loose", lambda o: ~secret(o)))).alias("loose"))


def _code(span: Column, strict: bool) -> Column:
    """Kind, votes (1 for, 2 against, 0 silent) and features of a span, as text."""
    digits = F.length(F.regexp_replace(span["value"], "[^0-9]", ""))
    in_gazetteer = F.lit(False)
    for kind, pattern in GAZETTEER.items():
        in_gazetteer = F.when(span["kind"] == kind, span["value"].rlike(pattern)).otherwise(in_gazetteer)
    bit = lambda c, yes="1", no="0": F.when(c, F.lit(yes)).otherwise(F.lit(no))
    secret, before = span["kind"] == "secret", span["before"]
    formed = F.lit(True) if strict else F.when(span["kind"] == "phone", digits.between(9, 12)).when(
        span["kind"] == "account", _account_check(span["value"])).otherwise(True)
    # Random signs change between letters and digits again and again; those of a file's hash do so too.
    random = span["value"].rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]")
    # A long code is a credential only if something names it or it begins like one.
    named = before.rlike(SECRET_CONTEXT) | in_gazetteer
    return F.concat(
        span["kind"], F.lit(":"), F.when(secret, bit(random, "0", "2")).otherwise(bit(formed, no="2")),
        # Most credentials have no known beginning, so its lack says nothing against them.
        F.when(in_gazetteer, "1").when(secret, "0").otherwise("2"),
        F.when(secret, bit(named, no="2")).otherwise(bit(before.rlike(CONTEXT))),
        bit(F.when(secret, before.rlike(SECRET_AGAINST)).otherwise(before.rlike(AGAINST)), "2"), F.lit(":"),
        bit(F.lit(strict)), bit(before.rlike(r"[\s:(\[\"'=]$|^$")))


@dataclass(frozen=True)
class Reliability:
    """Share of true spans, and each labeler's odds of a vote among true and among false spans."""

    share: float
    true: tuple[dict[str, float], ...]
    false: tuple[dict[str, float], ...]

    def probability(self, votes: str) -> float:
        yes, no = self.share, 1 - self.share
        for vote, t, f in zip(votes, self.true, self.false):
            yes, no = yes * t[vote], no * f[vote]
        return yes / (yes + no)


def estimate(counts: dict[str, int], steps: int = 50) -> Reliability:
    """Expectation maximisation over the counts of vote combinations, from the majority's view.

    Silence says nothing about a span.  The counts are joined by a few made-up
    spans, half of them true, on which each labeler is right four times in five:
    where a corpus has hardly any false spans (or true ones), that decides.
    """
    belief = {v: min(0.95, max(0.05, 0.5 + 0.2 * (v.count("1") - v.count("2")))) for v in counts}
    total = sum(counts.values())
    assumed = max(5.0, PRIOR_SHARE * total)
    for _ in range(steps):
        odds = []
        for right, vote in ((True, "1"), (False, "2")):
            weight = {v: n * (belief[v] if right else 1 - belief[v]) for v, n in counts.items()}
            sums = [{x: sum(w for v, w in weight.items() if v[i] == x) for x in "12"} for i in range(VOTERS)]
            odds.append(tuple({"0": 1.0} | {x: (found[x] + assumed * (0.8 if x == vote else 0.2)) / (found["1"] + found["2"] + assumed)
                                            for x in "12"} for found in sums))
        yes = sum(n * belief[v] for v, n in counts.items())
        found = Reliability((yes + assumed / 2) / (total + assumed), *odds)
        belief = {v: found.probability(v) for v in counts}
    return found


def _features(code: str) -> list[float]:
    kind, votes, own = code.split(":")
    return [1.0, *(float(kind == k) for k in KINDS + PROPOSED_KINDS), *(float(v == x) for v in votes for x in "12"), *map(float, own)]


def fit_classifier(codes: dict[str, int], reliability: Reliability, steps: int = 400) -> list[float]:
    """Weights of a logistic model, by gradient descent towards the estimated labels."""
    rows = [(_features(c), reliability.probability(c.split(":")[1]), n) for c, n in codes.items()]
    total, weights = sum(n for *_, n in rows), [0.0] * len(rows[0][0])
    for _ in range(steps):
        step = [0.0] * len(weights)
        for x, label, n in rows:
            gap = (label - _probability(weights, x)) * n / total
            step = [s + gap * v for s, v in zip(step, x)]
        weights = [w + 2 * s for w, s in zip(weights, step)]
    return weights


def _probability(weights: list[float], x: list[float]) -> float:
    return 1 / (1 + exp(-max(-30.0, min(30.0, sum(w * v for w, v in zip(weights, x))))))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data: doc_id, base and added, arrays of kind, start and end (exclusive, in code points).

    Both are in the order of ``KINDS`` and ``PROPOSED_KINDS``, then start.  A null text counts as empty.
    """
    found = stored(candidate_spans(docs))
    coded = found.select(F.explode(F.concat(F.transform("base", lambda s: _code(s, True)),
                                            F.transform("loose", lambda s: _code(s, False)))).alias("code"))
    codes = {r["code"]: r["count"] for r in coded.groupBy("code").count().collect()}
    accepted = []
    if codes:
        votes: dict[str, int] = {}
        for code, n in codes.items():
            votes[code.split(":")[1]] = votes.get(code.split(":")[1], 0) + n
        weights = fit_classifier(dict(sorted(codes.items())), estimate(dict(sorted(votes.items()))))
        accepted = [c for c in codes if _probability(weights, _features(c)) >= LEAST_PROBABILITY]
    known = F.array(*map(F.lit, sorted(accepted))).cast("array<string>")
    added = F.filter("loose", lambda s: F.array_contains(known, _code(s, False)))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return found.select("doc_id", F.transform("base", place).alias("base"), F.transform(added, place).alias("added"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans (base and added), n_added."""
    found = personal_spans(docs)
    of = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    every = F.concat(*(F.array_sort(F.concat(of("base", k), of("added", k))) for k in KINDS + PROPOSED_KINDS))
    return found.select("doc_id", *(F.size(of("base", k)).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(every).alias("spans"),
                        F.size("added").cast("long").alias("n_added"))
