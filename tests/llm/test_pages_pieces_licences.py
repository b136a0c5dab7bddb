"""Page wrappers, piece encoding and licences on small rows."""

import os

import pytest

from capturelake.llm.licences import with_licences
from capturelake.llm.page_wrappers import article_path, expression, main_text, merge, page_texts, parse, text_holders, wrapper_of
from capturelake.llm.piece_encoding import Vocabulary, with_tokens

PAGE = ("<html><head><title>T</title></head><body><nav><ul><li><a href='/x>y'>Menu</a><li>More</ul></nav><div class='cookie notice'>Accept</div>"
        "<article><header><h1>Head &amp; line</h1></header><p>One <b>bo</b>ld<br>word<p>Two{more}<div class=comments><p>First!</div>"
        "<script>var a = '<p>no</p>'</script></article><aside>Side</aside><footer>Foot</footer></body></html>")


def test_article_text_of_pages(spark):
    rows = [(1, "http://a.example/1", PAGE.format(more="")), (2, "http://A.example/2", PAGE.format(more="<p>Three &lt;3")),
            (3, "http://b.example/", "<body><div id=menu>Go</div><div id=content><p>Only text here<p>and here</div>"), (4, None, None), (5, "bad", "plain  text"),
            (5, "http://a.example/cut", "<body><article><p>Cut off <b>he")]
    found = sorted(tuple(r) for r in page_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).select("page_id", "text", "n_chars").collect())
    assert found == [(1, "Head & line One bold word Two", 29), (2, "Head & line One bold word Two Three <3", 38), (3, "Only text here and here", 23),
                     (4, "", 0), (5, "Cut off he", 10), (5, "plain text", 10)]


def test_wrapper_generalises_its_pages():
    one, two = (wrapper_of(parse(h)) for h in ("<div><h2>a</h2><p>b<p>c</div>", "<div><h2>a</h2><img><ul><li>x</ul><p>b</div>"))
    merged = merge(one, two)
    assert expression(merged) == "<div><h2>#</h2>(<ul><li>#</li></ul>)?(<p>#</p>)+</div>"
    assert main_text("<div><h2>a</h2><p>b</div>", article_path(merged)) == "a b"


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><article><p>Some text</article><div class=sidebar>Side</div>", "Some text"),
    ("<body><main class='with-banner'><p>Some text</main><nav>Go</nav>", "Some text"),
    ("<body><article class='post comments-open'><p>Some text<div class=comments>Me</div></article>", "Some text"),
    ("<body><article><div class='entry no-sidebar'><p>Some text</div></article><footer>End</footer>", "Some text"),
    ("<body><form id=page><h1>Title</h1><div><p>Some longer text</div></form>", "Title Some longer text"),
    ("<body><div class=links><a href=/>Home</a> | <a href=/b>B</a></div><div><h1>Title</h1><p class=lead>Lead</p><div><p>" + "Long text. " * 20 + "</div></div>",
     "Title Lead" + " Long text." * 20),
    ("<body><header>Site</header><div><header><h1>Title</h1></header><p>Some text</div>", "Title Some text")])
def test_articles_are_whole_whatever_their_class(html, text):
    wrapper = merge(wrapper_of(parse(html)), wrapper_of(parse(html)))
    assert main_text(html, article_path(wrapper), text_holders(wrapper)) == text == main_text(html, None)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_tokens_equal_those_of_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    texts = ["", None, " two  spaces ", "line\nend\ttab", "né日本🙂🙂", "<s> </s> <0x41>", "a" * 3000, "unhappily rejoining 12345!!!", "\x00", "國國"]
    docs = spark.createDataFrame([(i, t, "e") for i, t in enumerate(texts)], "doc_id bigint, text string, encoded string")
    found = {r["doc_id"]: r["encoded"] for r in with_tokens(docs, Vocabulary.load(model_file)).collect()}
    library = SentencePieceProcessor(model_file=model_file)
    assert [found[i]["tokens"] for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    assert all(r["restored"] for r in found.values())
    marked = with_tokens(docs.limit(1).selectExpr("'a▁b' as text"), Vocabulary.load(model_file)).first()
    assert not marked["encoded"]["restored"]


def test_licences_come_from_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("r/LICENSE", mit), ("r/a/b/LICENSE.txt", apache), ("r/x.c", "int x;"), ("r/a/y.c", None), ("r/a/b/c/z.c", "int z;"),
            ("r/a/b/own.c", "// code\n" + mit), ("q/none.c", "a licence of my own invention"), (None, "text"), ("r/x.c", "int x;")]
    found = sorted((r["path"] or "", r["licence"], r["licence_from"]) for r in with_licences(spark.createDataFrame(rows, "path string, text string")).collect())
    assert found == [("", None, None), ("q/none.c", None, None), ("r/LICENSE", "MIT", "r/LICENSE"), ("r/a/b/LICENSE.txt", "Apache-2.0", "r/a/b/LICENSE.txt"),
                     ("r/a/b/c/z.c", "Apache-2.0", "r/a/b"), ("r/a/b/own.c", "MIT", "r/a/b/own.c"), ("r/a/y.c", "MIT", "r"), ("r/x.c", "MIT", "r"), ("r/x.c", "MIT", "r")]


BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
{} *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
GNU = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""
NOTICES = [
    ("BSD-3-Clause", "// SPDX-License-Identifier: BSD-3-Clause"), ("GPL-3.0", "# SPDX-License-Identifier: GPL-3.0-or-later"), ("MPL-2.0", "/* SPDX-License-Identifier: MPL-2.0 */"),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0"), ("Zlib", "// SPDX-License-Identifier: Zlib"), ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0"),
    ("GPL-2.0", GNU.format("General Public License", 2)), ("GPL-3.0", GNU.format("General Public License", 3)), ("AGPL-3.0", GNU.format("Affero General Public License", 3)),
    ("LGPL-2.1", GNU.format("Lesser General Public License", 2.1)), ("LGPL-3.0", GNU.format("Lesser General Public License", 3)),
    ("BSD-2-Clause", BSD.format("")), ("BSD-3-Clause", BSD.format(" * 3. Neither the name of the copyright holder nor the names of its\n *    contributors may be used to endorse or promote products derived from\n"
                                                                 " *    this software without specific prior written permission.\n")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction"),
    ("MPL-2.0", " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License."),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc."),
    (None, "Released under the Example License"), (None, "Copyright 2020 A. Writer. All rights reserved.")]


def test_usual_forms_of_notices_name_their_licence(spark):
    rows = [(f"{i:02}/x.c", f"/*\n{text}\n */\nint x;") for i, (_, text) in enumerate(NOTICES)]
    found = sorted((r["path"], r["licence"]) for r in with_licences(spark.createDataFrame(rows, "path string, text string")).collect())
    assert found == [(path, licence) for (path, _), (licence, _) in zip(rows, NOTICES)]
