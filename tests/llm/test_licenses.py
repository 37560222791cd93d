"""Licence labels on notices made up for the test, and base phrases against a brute-force count."""

from __future__ import annotations

import re

from panelcast.llm.licenses import BASE_PHRASES, license_labels, scan_licenses


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_containment_keeps_the_exact_licence(save_documents, spark):
    got = by_id(license_labels(spark, save_documents([
        (1, "Text.\nThis work is licensed under the GNU General Public License, version 3."),
        (2, "Licensed under CC BY-NC 4.0."),
        (3, "SPDX-License-Identifier: MPL-2.0"),
        (4, "Nothing to see."), (5, None), (6, ""),
        (7, "MIT License. " * 3000),
    ])))
    assert got[1].labels == "gpl,gpl-3.0" and got[1].base_labels == "gpl"
    assert (got[1].first_word, got[1].last_word, got[1].n_base) == (7, 7, 1)
    assert got[2].labels == "cc-by,cc-by-nc-4.0"
    assert got[3].labels == "mpl-2.0" and got[3].base_labels == "" and got[3].first_word is None
    for i in (4, 5, 6):
        assert (got[i].labels, got[i].n_base, got[i].score) == ("", 0, 0.0)
    assert got[5].n_words == 0
    assert (got[7].n_base, got[7].first_word, got[7].last_word) == (3000, 0, 5998)


def test_wrapped_notices_give_the_same_labels(save_documents, spark):
    notices = {
        "Under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Mozilla Public License 2.0": "mpl", "All rights reserved": "proprietary", "CC BY 4.0": "cc-by,cc-by-4.0",
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND": "apache",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
        "https://creativecommons.org/licenses/by/4.0/": "cc-by-4.0,creative-commons",
    }
    gaps = [" ", "\n", "\n * ", "  ", "\r\n# "]
    texts = [notice.replace(" ", gap) for notice in notices for gap in gaps]
    got = by_id(license_labels(spark, save_documents(list(enumerate(texts)))))
    assert [got[i].labels for i in range(len(texts))] == [labels for labels in notices.values() for _ in gaps]


def test_labels_need_whole_words_and_versions(save_documents, spark):
    notices = {"LGPL-2.1": "lgpl-2.1", "AGPLv3": "agpl-3.0", "GPLv2": "gpl-2.0", "submit license": "", "a misc license": "",
               "GPL 2.1": "", "LGPL 3": "lgpl-3.0", "Apache License 2.0.": "apache,apache-2.0", "Apache License 2.7": "apache",
               "MIT licensed; see www.apache.org/licenses/LICENSE-2.0": "apache-2.0,mit"}
    got = by_id(license_labels(spark, save_documents(list(enumerate(notices)))))
    assert [got[i].labels for i in range(len(notices))] == list(notices.values())


def test_phrases_match_brute_force(save_documents, spark):
    texts = ["the GNU\tGeneral-Public  License and gnu general public licenses", "ccc by cc, by the MIT license mit",
             "éapache license apache license", "CC BY CC BY", "cc\nby", "apache-license\x00mit_license", "ccby"]
    got = by_id(license_labels(spark, save_documents(list(enumerate(texts)))))
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for p, label in BASE_PHRASES.items() for k in range(len(words))
                  if words[k:k + len(p.split())] == p.split()]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert row.first_word == (min(places)[0] if places else None)


def test_other_columns_and_repeated_rows_pass_through(spark):
    rows = [(1, "MIT License", "a"), (1, "MIT License", "a"), (None, "x", None)]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    assert out.count() == 3 and dict(out.dtypes)["n_words"] == "bigint"
    assert scan_licenses(out.limit(0)).count() == 0


def test_license_plan_has_no_python_and_no_shuffle(save_documents, spark):
    plan = license_labels(spark, save_documents([(1, "a")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
