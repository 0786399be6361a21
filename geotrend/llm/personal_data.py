"""Personal data and secrets in texts, found and redacted with DataFrame functions.

Formats with fixed rules (e-mail addresses, IP addresses, card and phone numbers) are decided by
those rules. Secrets have no fixed format, and neither have national phone, ID and bank numbers,
which count as secrets too: generous generators propose spans that may overlap,
boosted trees score each by its format and the words before it, and a threshold set for a given
precision decides. The trees are trained here, on examples made by rule, and become one SQL
expression, so that texts never leave the engine's own operators.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

# Each pattern begins where a run of its characters begins, or where the last match ended, so that
# a long run is read once. Possessive loops keep the matcher's stack flat.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Quick tests that a text must pass before its places are looked for.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

_NAMES = "password|passwd|secret|token|key"
#: What the keys of some services begin with, and words before numbers that name a thing.
_PREFIXES = "gh[opsu]_|github_pat_|glpat-|sk_(?:live_|test_)?|pk_(?:live_|test_)?|xox[abp]-"
_THINGS = "order|invoice|score|ticket|case|item|part|model|version|count|result|room|lot"
_BANK = r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+"
#: Groups of phone numbers without a country code, of ID numbers and of bank accounts.
_GROUPED = (
    r"\([0-9]{2,5}\) ?[0-9]{3,4}[ .-]?[0-9]{3,5}",
    r"(?:1[ .-])?[2-9][0-9]{2}[ .-][0-9]{3}[ .-][0-9]{4}",
    r"0[0-9]{2,4}[ /-][0-9]{5,8}",
    r"0[0-9](?:[ .-][0-9]{2}){4}",
    r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
    _BANK,
)
GENERATORS = (
    rf"(?<![A-Za-z0-9_])(?:{_PREFIXES})?+(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{12,}}+",
    rf"""(?i)(?<=(?:{_NAMES})["' ]{{0,2}}[=:]["' ]{{0,3}})[^\s"'=:]{{8,}}+""",
    r"(?<![A-Za-z0-9+])\(?[0-9]{1,5}+\)?(?:[ ./-]?[0-9]{2,8}+){1,5}+(?![A-Za-z0-9])",
    rf"(?<![A-Za-z0-9]){_BANK}(?![A-Za-z0-9])",
)
_CONTEXT = 24

EXAMPLES = 15_500
EXAMPLE_KINDS = 31
TREES = 20
PRECISION = 0.995


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    digits = F.reverse(_digits(hit))

    def value(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda hit: F.length(_digits(hit)).between(14, 19) & _luhn(hit),
    "phone": lambda hit: F.length(_digits(hit)).between(10, 15),
}


def _places(text: Column, pattern: str) -> Column:
    """Matches of the pattern from left to right: start, end, hit and the characters before it."""
    # What lies between the matches gives their places.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        place = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("hit"), F.right(part["gap"], F.lit(_CONTEXT)).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(place)).alias("found"))

    none = F.array().cast("array<struct<start: int, end: int, hit: string, before: string>>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda x: x["found"])
    return F.filter(found, lambda x: x["hit"].isNotNull())


def _span(kind: str, place: Column) -> Column:
    return F.struct(place["start"].alias("start"), place["end"].alias("end"), F.lit(kind).alias("kind"))


_SPANS = "array<struct<start: int, end: int, kind: string>>"
_NO_SPANS = lambda: F.array().cast(_SPANS)


def _rule_spans(text: Column, kind: str) -> Column:
    valid = F.filter(_places(text, PATTERNS[kind]), lambda x: _VALID[kind](x["hit"]))
    return F.when(text.rlike(_HINTS[kind]), F.transform(valid, lambda x: _span(kind, x)).cast(_SPANS)).otherwise(_NO_SPANS())


def _features(hit: Column, before: Column) -> dict[str, Column]:
    length = F.length(hit)
    share = lambda letters: F.length(F.regexp_replace(hit, f"[^{letters}]+", "")) / length
    return {
        "length": length.cast("double"),
        "digits": share("0-9"),
        "capitals": share("A-Z"),
        "hexadecimal": share("0-9a-f"),
        "changes": F.size(F.regexp_extract_all(hit, F.lit("[A-Za-z][0-9]|[0-9][A-Za-z]"), 0)) / length,
        "named": before.rlike(rf"(?i)(?:{_NAMES})[^A-Za-z0-9]*$").cast("double"),
        "grouped": hit.rlike(f"^(?:{'|'.join(_GROUPED)})$").cast("double"),
        "prefixed": hit.rlike(f"^(?:AKIA|ASIA|{_PREFIXES})").cast("double"),
        "thing": before.rlike(rf"(?i)\b(?:{_THINGS})s?[^A-Za-z0-9]*$").cast("double"),
    }


def _examples(spark: SparkSession) -> DataFrame:
    """Candidates made by rule, with the characters before them and whether they are secrets."""
    noise, i = F.sha2(F.col("id").cast("string"), 256), F.col("id")
    mixed = F.translate(noise, "0123456789abcdef", "AJKQ2ZXWNVBMRT5Y")
    word = F.translate(noise, "0123456789", "etaoinshrl")
    digits = F.translate(noise, "abcdef", "123456")
    groups = lambda form: F.regexp_replace(digits, "^" + "".join(f"([0-9]{{{n}}})" for n in form[0]) + ".*$", form[1])
    size = (i % 11).cast("int")
    kinds = [  # text before, candidate, secret
        ("deploy with ", F.concat(F.lit("AKIA"), F.substring(mixed, 1, 16)), 1),
        ("the build of ", F.concat(F.lit("release"), F.substring(noise.cast("string"), 1, 3), F.lit("20250310")), 0),
        ("password=", F.substring(noise, F.lit(1), size + 10), 1),
        ("password: ", F.substring(word, F.lit(1), size + 8), 0),
        ('token = "', F.substring(noise, F.lit(1), size * 3 + 16), 1),
        ("order number ", F.translate(F.substring(noise, F.lit(1), size + 12), "abcdef", "123456"), 0),
        ("api_key: ", F.substring(mixed, F.lit(1), size + 16), 1),
        ("we saw ", F.concat(F.substring(word, F.lit(1), size + 11), (i % 97).cast("string")), 0),
        ("call me at ", groups(((3, 3, 4), "($1) $2-$3")), 1),
        ("it was on ", groups(((2, 1, 1), "20$1-0$2-1$3")), 0),
        ("my number is ", groups(((3, 2, 4), "$1-$2-$3")), 1),
        ("in the years ", groups(((2, 2), "19$1-20$2")), 0),
        ("pay to ", groups(((2, 4, 4, 4, 4, 2), "DE$1 $2 $3 $4 $5 $6")), 1),
        ("a total of ", groups(((2, 3, 3), "$1 $2 $3")), 0),
        ("secret_access_key = ", F.substring(F.base64(F.unhex(noise)), 1, 40), 1),
        ("the key: ", F.concat(F.substring(word, 1, 7), F.lit("/"), F.substring(word, F.lit(8), size + 6)), 0),
        ("pushed with ", F.concat(F.lit("ghp_"), F.substring(F.translate(noise, "0123abcdef", "KmQzXwvTGh"), 1, 36)), 1),
        ("saved as ", F.concat(F.lit("IMG20250310"), F.substring(digits, 1, 6)), 0),
        ("paid with ", F.concat(F.lit("sk_live_"), F.substring(F.translate(noise, "0123abcdef", "KmQzXwvTGh"), 1, 24)), 1),
        ("the file ", F.concat(F.lit("sha256"), F.substring(word, F.lit(1), size + 6), F.substring(digits, 1, 1)), 0),
        ("signed with ", F.concat(F.lit("ASIA"), F.substring(mixed, 1, 16)), 1),
        ("trained on ", F.concat(F.substring(word, 1, 4), F.substring(digits, 1, 1), F.substring(word, 5, 4), F.substring(digits, 2, 2), F.substring(word, 9, 7), F.substring(digits, 4, 2)), 0),
        ("reach me on ", groups(((3, 3, 4), "$1-$2-$3")), 1),
        ("fixed by commit ", F.substring(noise, F.lit(1), size * 3 + 10), 0),
        ("a secret: ", F.substring(mixed, F.lit(1), size + 14), 1),
        ("your order ", groups(((3, 2, 4), "$1-$2-$3")), 0),
        ("passwd: ", F.substring(mixed, F.lit(1), size + 9), 1),
        ("invoice ", groups(((3, 3, 4), "$1-$2-$3")), 0),
        ("about ", groups(((2, 3), "$1 $2")), 0),
        ("ticket ", groups(((3, 2, 4), "$1-$2-$3")), 0),
        ("the change ", F.substring(noise, F.lit(1), size % 4 + 12), 0),
    ]
    pick = lambda k: reduce(lambda w, n: w.when(i % len(kinds) == n, kinds[n][k] if isinstance(kinds[n][k], Column) else F.lit(kinds[n][k])), range(1, len(kinds)), F.when(i % len(kinds) == 0, kinds[0][k] if isinstance(kinds[0][k], Column) else F.lit(kinds[0][k])))
    return spark.range(EXAMPLES).select(pick(0).alias("before"), pick(1).alias("hit"), pick(2).alias("secret"))


class SecretScore:
    """Boosted trees of two levels, and the score from which a candidate counts as a secret."""

    def __init__(self, names: list[str], x: np.ndarray, y: np.ndarray):
        learn = np.arange(len(y)) // EXAMPLE_KINDS % 4 < 3  # the rest, of all kinds, sets the threshold
        self.names, self.trees = names, []
        margin = np.zeros(len(y))
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-margin))
            slope, weight = np.where(learn, y - chance, 0), np.where(learn, chance * (1 - chance), 0)
            feature, cut = self._split(x, slope, weight)
            low = x[:, feature] <= cut
            tree = [feature, cut]
            for side in (low, ~low):
                f, c = self._split(x, slope * side, weight * side)
                leaves = []
                for leaf in (side & (x[:, f] <= c), side & (x[:, f] > c)):
                    value = 0.5 * slope[leaf].sum() / (weight[leaf].sum() + 1)
                    margin[leaf] += value
                    leaves.append(float(value))
                tree.append((f, c, *leaves))
            self.trees.append(tree)
        order = np.argsort(-margin[~learn], kind="stable")
        right = np.cumsum(y[~learn][order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= PRECISION)
        self.threshold = float(margin[~learn][order][enough[-1]]) if len(enough) else np.inf

    @staticmethod
    def _split(x: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
        best = (-1.0, 0, 0.0)
        for f in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 19))):
                low = x[:, f] <= cut
                gain = sum(slope[s].sum() ** 2 / (weight[s].sum() + 1) for s in (low, ~low))
                best = max(best, (gain, f, float(cut)))
        return best[1:]

    @classmethod
    def train(cls, spark: SparkSession) -> SecretScore:
        features = _features(F.col("hit"), F.col("before"))
        rows = _examples(spark).select(*(v.alias(k) for k, v in features.items()), "secret").collect()
        table = np.array([tuple(r) for r in rows], float)
        return cls(list(features), table[:, :-1], table[:, -1])

    def of(self, features: Column) -> Column:
        """The score of a struct of features."""
        at_most = lambda f, cut: features[self.names[f]] <= F.lit(cut)
        leaf = lambda f, cut, low, high: F.when(at_most(f, cut), F.lit(low)).otherwise(F.lit(high))
        return sum((F.when(at_most(f, cut), leaf(*low)).otherwise(leaf(*high)) for f, cut, low, high in self.trees), F.lit(0.0))


def _secret_spans(text: Column, score: SecretScore) -> Column:
    candidates = F.array_distinct(F.concat(*(_places(text, g) for g in GENERATORS)))
    rated = F.transform(
        F.transform(candidates, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.struct(*(v.alias(k) for k, v in _features(x["hit"], x["before"]).items())).alias("features"))),
        lambda x: F.struct(score.of(x["features"]).alias("score"), x["start"].alias("start"), x["end"].alias("end")),
    )
    chosen = F.array_distinct(F.transform(F.filter(rated, lambda x: x["score"] >= score.threshold), lambda x: _span(SECRET, x)))
    return F.when(text.rlike(rf"[0-9][A-Za-z]|[A-Za-z][0-9]|[0-9][) ./-]{{1,2}}[0-9]{{2}}|(?i)(?:{_NAMES})"), chosen.cast(_SPANS)).otherwise(_NO_SPANS())


def find_personal_data(docs: DataFrame, column: str = "spans") -> DataFrame:
    """docs with the named column: start, end (exclusive, in characters) and kind of each find in text, in order.

    Spans of one kind may overlap those of another; a secret that overlaps a find by rule, or
    lies within another secret, is left out. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    score = SecretScore.train(docs.sparkSession)
    out = docs.withColumns({"_rules": F.concat(*(_rule_spans(text, k) for k in KINDS)), "_secrets": _secret_spans(text, score)})

    def alone(x: Column) -> Column:
        meets = lambda y: (y["start"] < x["end"]) & (y["end"] > x["start"])
        holds = lambda y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (y["end"] - y["start"] > x["end"] - x["start"])
        return ~F.exists("_rules", meets) & ~F.exists("_secrets", holds)

    rank = lambda x: F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), x["kind"])
    found = F.concat("_rules", F.filter("_secrets", alone))
    order = F.sort_array(F.transform(found, lambda x: F.struct(x["start"].alias("start"), rank(x).alias("rank"), x.alias("span"))))
    return out.withColumn(column, F.transform(order, lambda x: x["span"])).drop("_rules", "_secrets")


def redact(docs: DataFrame) -> DataFrame:
    """docs with every find in text replaced by its kind in brackets; finds that overlap become one."""

    def add(so_far: Column, span: Column) -> Column:
        before = F.substring("text", so_far["at"] + 1, span["start"] - so_far["at"])
        parts = F.concat(so_far["parts"], F.array(before, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(span["start"] >= so_far["at"], parts).otherwise(so_far["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda x: F.concat(F.array_join(x["parts"], ""), F.substring("text", x["at"] + 1, F.length("text")))
    clean = F.when(F.size("_found") == 0, F.col("text")).otherwise(F.aggregate("_found", start, add, rest))
    return find_personal_data(docs, "_found").withColumn("text", clean).select(docs.columns)
