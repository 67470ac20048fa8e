"""How well the segment model reads personal data with new digits and in new contexts.

Many of the forms are among those it is trained on, so this doesn't measure how it does on
unseen ones. All numbers are made up for the test: # is a random digit."""

from __future__ import annotations

import random
import re

from chronolog.llm.personal_data import all_spans, base_spans, trained
from chronolog.llm.segment_crf import luhn

FOUND = {
    "phone": [
        "phone (###) ###.####", "(###)-###-####", "phone: ###-####", "my mobile ### ### ####", "Tel.: ### ### ####",
        "#.###.###.####", "reach me at ###-###-####", "Fax ###.###.####", "cell: ##########",
    ],
    "card": ["card ####.####.####.####", "paid with #### ###### #####", "visa ####/####/####/####"],
}
CLEAN = [
    "id ###-##-####", "at ##.####, ##.#### north", "ISBN ###-#-###-#####-#", "zip #####-####", "$#,###.## or ##%", "v#.##.#",
    "room ###-#", "from #### to ####", "## ### ### people", "score #-#", "part ab##-####", "on #/##/##", "####.##.##",
    "IBAN ab## #### #### #### ####", "[##]", "#:##.##", "ratio #.###e-##", "vol. ##(#): ###-###", "grid ##,##", "## x ## cm",
    "sections #.#.# and #.#.#", "the years ####-####", "#### ab ####", "isbn #-####-####-#",
]


def _filled(draw: random.Random, form: str) -> str:
    return re.sub("#", lambda _: draw.choice("0123456789"), form)


def test_precision_and_recall_in_new_contexts():
    draw, right, missed, wrong = random.Random(3), 0, 0, 0
    for kind, forms in FOUND.items():
        for form in forms * 20:
            text = _filled(draw, form)
            while kind == "card" and not luhn(re.sub(r"\D", "", text)):
                text = _filled(draw, form)
            expected = (kind, re.search(r"[0-9(]", text).start(), len(text))
            spans = all_spans(text, trained())
            right, missed = right + (expected in spans), missed + (expected not in spans)
            wrong += sum(span != expected for span in spans)
    for form in CLEAN * 20:
        text = _filled(draw, form)
        wrong += len(set(all_spans(text, trained())) - set(base_spans(text)))
    assert right / (right + missed) >= 0.9
    assert right / (right + wrong) >= 0.8


def test_numbers_of_other_kinds_are_left_alone():
    for text in ("523-55-1055", "52.5200, 13.4050", "ISBN 978-3-16-148410-0"):
        assert not all_spans(text, trained())
    assert all_spans("phone 523 555 1055", trained()) == [("phone", 6, 18)]
