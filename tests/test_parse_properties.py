"""The fast number parsing agrees with a plain statement of the rule.

The rule: optional surrounding white space, optional sign, digits with an
optional fraction (or a fraction alone), an optional exponent. Integers keep
the integer part, truncated toward zero, inside the 32-bit range; doubles
must be finite.
"""

from __future__ import annotations

import math
import random
import re

from tillhouse.functions.parse import parse_double, parse_int

RULE = re.compile(r"^[ \t\n\r\f\v]*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)[ \t\n\r\f\v]*$")
ALPHABET = list("0123456789") * 4 + list(".eE+- \t") * 2 + list("dfxNaIn,%")


def expected(text: str | None) -> tuple[int | None, float | None]:
    if text is None:
        return None, None
    m = RULE.match(text)
    if not m:
        return None, None
    value = float(m.group(1))
    if not math.isfinite(value):
        return None, None
    as_int = int(value) if -(2**31) - 1 < value < 2**31 else None
    return as_int, value


def samples(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "1e309", "-1e309", "2147483647.9", "-2147483648.9", "2147483648", "1.", ".5"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 9))))
    return out


def test_parsing_matches_the_rule(spark):
    texts = samples(4000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_int("s").alias("i"), parse_double("s").alias("d")).collect()
    mismatches = []
    for r in rows:
        want_i, want_d = expected(r.s)
        same_d = (want_d is None and r.d is None) or (
            want_d is not None and r.d is not None and math.isclose(want_d, r.d, rel_tol=1e-15)
        )
        if r.i != want_i or not same_d:
            mismatches.append((r.s, r.i, r.d, want_i, want_d))
    assert not mismatches, mismatches[:10]
