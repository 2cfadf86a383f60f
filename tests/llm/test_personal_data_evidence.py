"""What the labelers and the span classifier add to the strict patterns, on invented data."""

import random

import numpy as np
import pytest

from semcat.llm.personal_data import KINDS, NO, YES, estimate, find_personal_data, known_number


@pytest.mark.parametrize("kind, value, known", [
    ("card", "4111 1111 1111 1111", True), ("card", "9111 1111 1111 1111", False), ("card", "378282246310005", True),
    ("phone", "+49 30 123456", True), ("phone", "+28 30 123456", False), ("phone", "030 1234 5678", True),
    ("phone", "11 222 3333", False), ("ip", "192.168.0.1", True), ("ip", "127.0.0.1", False), ("ip", "240.1.1.1", False),
    ("email", "a (at) b.org", True), ("email", "a (at) b.qqq", False)])
def test_lists_know_values(kind, value, known):
    assert known_number(kind, value) is known


def test_labelers_have_their_own_reliability_on_each_kind():
    # invented votes: the second labeler is always right on e-mail addresses and guesses on phone numbers
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.5
    kinds = np.where(np.arange(4000) < 2000, KINDS.index("email"), KINDS.index("phone"))
    right = lambda share: np.where(rng.random(4000) < share, truth, ~truth)
    second = np.where(kinds == KINDS.index("email"), truth, rng.random(4000) < 0.5)
    seen = np.where(np.column_stack([right(0.85), second, right(0.85)]), YES, NO)
    found = estimate(kinds, seen, np.ones(4000)) > 0.5
    email = kinds == KINDS.index("email")
    assert (found == truth)[email].mean() > 0.97
    assert (found == truth)[~email].mean() > 0.8


def test_finds_local_numbers_and_leaves_other_numbers_alone(documents):
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    # invented people and numbers: strict phone numbers to learn from, local ones to find, and order numbers to leave
    known = [f"Please call {rng.choice(['me', 'us', 'Ann'])} at +49 30 {digits(7)} today." for _ in range(150)]
    failed = [f"The invoice says +{digits(2)} {digits(3)} on order {digits(4)}." for _ in range(60)]
    local = [f"Please call {rng.choice(['me', 'us', 'Ann'])} at 030 {rng.randrange(1000, 9999)} {digits(4)} today." for _ in range(100)]
    orders = [f"The invoice for part 1{digits(1)}-{digits(3)}-{digits(4)} is paid." for _ in range(100)]
    # a phone number before another number: one span, not one with and one without its country code
    both = [f"Please call us at +1 (826) 555-40{digits(2)} 190.137.223.{rng.randrange(10, 99)} today." for _ in range(20)]
    texts = known + failed + local + orders + both
    found = {r.doc_id: [s for s in r.spans if s not in r.base] for r in find_personal_data(documents(texts)).collect()}
    first = len(known) + len(failed)
    assert sum(bool(found[i]) for i in range(first, first + 100)) >= 95
    assert sum(bool(found[i]) for i in range(first + 100, first + 200)) <= 2
    assert all(len([s for s in found[i] if s.kind == "phone"]) <= 1 for i in range(first + 200, len(texts)))
