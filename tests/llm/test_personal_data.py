"""Fixed kinds of personal data against plain patterns, and on texts that make patterns slow."""

import random
import re
import time

import pytest

from quarry.llm.personal_data import candidates, fixed_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind, found):
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return max(map(int, found.split("."))) <= 255
    return {"email": True, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


@pytest.mark.parametrize("seed", range(5))
def test_fixed_kinds_equal_plain_patterns(seed):
    """Texts made up for the test from pieces of addresses and numbers."""
    pick = random.Random(seed)
    pieces = ["a", "B7", "@", ".", "..", "-", "+", "1", "0", "00255", "256", "4111 1111 1111 1111", "+1 (555) 010-9999", "1.2.3.4", "x.org", " ", "\n", "é", "_%"]
    for _ in range(400):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(1, 30)))
        want = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m[0])]
        assert fixed_spans(text) == want, text


@pytest.mark.parametrize("text", ["0" * 5000 + "1.1.1.1", "7" * 1_000_000, "1." * 500_000, "字" * 1_000_000, "a" * 500_000 + "@", "+1" + "(" * 500_000, "a@" * 500_000])
def test_long_runs_take_seconds(text):
    begin = time.monotonic()
    spans = fixed_spans(text)
    assert len(list(candidates(text, spans))) >= 0
    assert time.monotonic() - begin < 10
    assert spans == [("ip", 0, 5007)] or not text.startswith("00")
