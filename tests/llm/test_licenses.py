"""Licence names against a search at every word, and tags that text follows."""

import random

import pytest

from relaytide.llm.licenses import NAMES, scan
from relaytide.llm.text import words


def test_names_match_a_search_at_every_word():
    rng = random.Random(3)
    for _ in range(2000):
        text = " ".join(rng.choices(["mit", "MIT License", "license", "Apache-License,", "apache", "GNU Lesser General Public License.", "public", "é"], k=rng.randrange(12)))
        found = words(text)
        places = [(at, label) for at in range(len(found)) for phrase, label in NAMES.items() if found[at:at + len(phrase.split())] == phrase.encode().split()]
        starts = [at for at, _ in places]
        assert scan(text)[:5] == (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


@pytest.mark.parametrize("text, labels", [
    ("// SPDX-License-Identifier: MIT. See LICENSE", "mit"), ("/* SPDX-License-Identifier: GPL-2.0+ */", "gpl-2.0+"),
    ("SPDX-License-Identifier: (MIT OR ISC) and more text here", "isc,mit"), ("SPDX-License-Identifier: MIT OR", ""),
    ("GNU Lesser General Public License", "gpl,lgpl"), ("the BSD license", "bsd"), ("GNU Affero General Public License", "agpl,gpl")])
def test_labels(text, labels):
    assert scan(text)[5] == labels
