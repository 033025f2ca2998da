"""Licences named by tags. The texts are made up for the tests."""

from moodlake.llm.license_rules import find_licenses


def test_any_tag_is_read_by_its_form(spark):
    texts = ["// SPDX-License-Identifier: BSD-3-Clause", "# SPDX-License-Identifier: GPL-3.0-or-later\nimport os",
             "SPDX-License-Identifier: (MIT OR LGPL-2.1+) AND CC0-1.0. And so on", "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */",
             "SPDX-License-Identifier:", "SPDX-License-Identifier: MIT", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [
        (0, "BSD-3-Clause"), (1, "GPL-3.0"), (2, "CC0-1.0"), (2, "LGPL-2.1"), (2, "MIT"), (3, "GPL-2.0"), (5, "MIT")]
    assert {tuple(r.sentences) for r in rows if r.doc_id == 5} == {("mit-name",)}
