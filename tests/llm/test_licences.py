import re

import pytest

from shoptrail.llm import queries
from shoptrail.llm.licence_texts import FAMILIES
from shoptrail.llm.licences import find_licences, fit_licence_model, train_licence_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_text_batch,
    to_multiset,
    read_parquet_rows,
)

# Examples that are not in the classifier's training data.
HELD_OUT_EXAMPLES = {
    "The code is under the MIT licence.": ["MIT"],
    "(c) 2020 Someone. All rights reserved.": ["proprietary"],
    "Copyright 2020 Someone. All rights reserved. Licensed under the BSD-3-Clause.": [
        "BSD"
    ],
    "This is free software; you can use it\nunder the terms of the GNU Lesser General Public\nLicense": [
        "LGPL"
    ],
    "Photo by Jo, CC BY-SA 3.0": ["CC-BY-SA"],
    "Released under GPLv3.\nThe manual is licensed under CC BY 4.0.": ["GPL", "CC-BY"],
    "Distributed under the Boost Software License, Version 1.0.": ["unknown"],
    "This library is licensed under the Eclipse Public License 2.0": ["unknown"],
    "Licensed under the Artistic License.": ["unknown"],
    "A fishing license costs ten dollars.": [],
    "The prisoners were released under guard.": [],
    "It was published by the foundation in 1990 and is available in any library.": [],
    "mit": [],
}


@pytest.fixture(scope="module")
def model(sample_corpus):
    return fit_licence_model(
        [
            text
            for (text,) in read_parquet_rows(sample_corpus, "documents", "text")[:300]
        ]
    )


def families(model, texts):
    return [
        [notice["family"] for notice in notices]
        for notices in model.scan(make_text_batch(texts)).to_pylist()
    ]


def test_classifies_held_out_examples(model):
    assert (
        dict(zip(HELD_OUT_EXAMPLES, families(model, HELD_OUT_EXAMPLES)))
        == HELD_OUT_EXAMPLES
    )


def test_classifies_all_standard_notices(model):
    for name, family in FAMILIES.items():
        notices = [
            *family.passages,
            *(f"Licensed under the {alias}." for alias in family.names),
        ]
        assert dict(zip(notices, families(model, notices))) == dict.fromkeys(
            notices, [name]
        )


def test_locates_notice_at_end_of_long_text(model):
    text = f"{EDGE_CASE_ROWS[-1][1]}.\n\nReleased under the MIT License."
    ((notice,),) = model.scan(make_text_batch([text])).to_pylist()
    assert text[notice["start"] : notice["end"]] == "Released under the MIT License"
    assert notice["probability"] > 0.9 and notice["similarity"] == 1


def test_licence_report_agrees_with_keyword_search(spark, large_corpus):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights",
    }
    expected = {
        doc_id: ",".join(
            family
            for family, keyword in keywords.items()
            if re.search(rf"\b{keyword}\b", text)
        )
        for doc_id, text in read_parquet_rows(
            large_corpus, "documents", "doc_id", "text"
        )
    }
    actual = {
        row.doc_id: row.families
        for row in queries.licence_report(spark, large_corpus).collect()
    }
    assert actual.keys() == expected.keys()
    assert sum(actual[doc_id] != expected[doc_id] for doc_id in expected) <= 0.01 * sum(
        map(bool, expected.values())
    )


def test_trains_and_finds_no_notices_on_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = find_licences(odd_docs, train_licence_model(odd_docs)).collect()
    assert to_multiset((row.doc_id, len(row.notices)) for row in actual) == to_multiset(
        (doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_licences(no_docs, train_licence_model(no_docs)).collect() == []
