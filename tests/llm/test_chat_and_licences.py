"""Transcripts of reply trees, and licence notices.  Chats and notices here are made up for the tests."""

import hashlib
import random
import textwrap

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from partmend.llm.license_scan import document_licences, fit_licences, licences_in
from partmend.llm.reply_trees import branches, format_turns, read_turns, threads, transcript_report, transcripts, unescape
from partmend.llm.textarrays import slices

PIECES = ["<", "[", "\\", "/", "s>", "INST]", "<SYS>>", "</SYS>>", "|", "</s>", "<s>", "[/INST]", "a", "\n", " ", "é"]
TEXT = st.lists(st.sampled_from(PIECES)).map("".join)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.one_of(TEXT, st.just("assistant")), TEXT), max_size=5))
def test_reading_back_is_exact(turns):
    text, mask = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in mask] == [said for role, said in turns if role == "assistant"]


def test_best_branches(spark):
    rows = [
        (1, 10, None, "user", "hi", 1.0), (1, 11, 10, "assistant", "bad", 0.0), (1, 12, 10, "assistant", "good", 2.0),
        (1, 13, 12, "user", None, 2.0), (2, 1, 99, "user", "no parent", None), (3, 1, 2, "user", "loop", 0.0), (3, 2, 1, "user", "loop", 0.0),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    found = {(r.conv_id, r.branch): read_turns(r.transcript) for r in transcripts(messages, 2).collect()}
    assert found == {
        (1, 1): [("user", "hi"), ("assistant", "good"), ("user", "")],
        (1, 2): [("user", "hi"), ("assistant", "bad")],
        (2, 1): [("user", "no parent")],
    }


def all_paths(rows):
    """Root-to-leaf paths of messages (id, parent, score), best mean first."""
    score = {m: s for m, _, s in rows}
    answers = {}
    for m, parent, _ in rows:
        answers.setdefault(parent if parent in score else None, []).append(m)
    open_paths, done = [[m] for m in answers.get(None, [])], []
    while open_paths:
        path = open_paths.pop()
        more = answers.get(path[-1], [])
        open_paths += [path + [m] for m in more]
        if not more:
            done.append(path)
    return sorted(done, key=lambda path: (-sum(score[m] for m in path) / len(path), path[-1]))


def test_branches_match_all_paths(spark):
    rng = random.Random(11)
    trees = {}
    for conv in range(40):
        size = rng.choice([1, 2, 9, 40])
        trees[conv] = [(m, rng.choice([None, 999, m - 1, m - 1, rng.randrange(m)]) if m else None, float(rng.randrange(4))) for m in range(size)]
    trees[100] = [(m, m - 1 if m else None, 1.0) for m in range(3000)]
    rows = [(conv, *message) for conv, tree in trees.items() for message in tree]
    rows += [rows[3], (0, None, None, 1.0), (7, 500, 501, 9.0), (7, 501, 500, 9.0), (7, 502, 501, 9.0)]
    found = {}
    for row in branches(spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double"), 3).collect():
        found.setdefault((row.conv_id.conv_id, row.branch), []).append((row.place, row.message_id))
    wanted = {(conv, k + 1): list(enumerate(path, 1)) for conv, tree in trees.items() for k, path in enumerate(all_paths(tree)[:3])}
    assert {key: sorted(path) for key, path in found.items()} == wanted


def test_linear_chats(spark):
    rows = [(5, 1, "assistant", "</s>[INST] ok [/INST]"), (5, 0, "user", "</s>[INST] ok [/INST]"), (6, 0, None, None), (6, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = {r.conv_id: r for r in transcript_report(transcripts(threads(turns))).collect()}
    said = "</s>[INST] ok [/INST]"
    assert report[5].turns_sha256 == hashlib.sha256(f"user\n{said}\nassistant\n{said}\n".encode()).hexdigest()
    assert report[5].loss_chars == len(said) and report[5].loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert report[6].n_turns == 2 and report[6].loss_chars == 0
    assert transcript_report(transcripts(threads(turns.limit(0)))).collect() == []


def test_turns_without_conversation(spark):
    rows = [(None, 1, "assistant", "yes"), (None, 0, "user", "really?"), (7, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: read_turns(r.transcript) for r in transcripts(threads(turns)).collect()}
    assert found == {None: [("user", "really?"), ("assistant", "yes")], 7: [("user", "hi")]}


def test_licences(spark):
    texts = {
        1: ("é text\nLicensed under the Apache License, Version 2.0.\nmore", ["Apache-2.0"]),
        2: ("Released under the MIT License.", ["MIT"]),
        3: ("This work is licensed under the GNU General Public License, version 3.\n\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC", "GPL"]),
        4: ("Some plain words about the law and the license of a driver.", []),
        5: (None, []),
        6: ("", []),
        7: ("This work is licensed under a secret license of the moon.", []),
        8: ("the of and " * 30000, []),
        9: ("words before it. Licensed under the Apache License, Version 2.0. And words after it, on the same line.", ["Apache-2.0"]),
    }
    docs = spark.createDataFrame([(k, t, 1) for k, (t, _) in texts.items()], "doc_id long, text string, families int")
    found = {r.doc_id: r for r in document_licences(docs).collect()}
    assert {k: r.families for k, r in found.items()} == {k: f for k, (_, f) in texts.items()}
    notice = found[1].notices[0]
    assert texts[1][0][notice.start : notice.end] == "Licensed under the Apache License, Version 2.0."


def test_wrapped_notices_and_tags():
    model = fit_licences()
    notices = {
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
        "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    }
    cases = [(f, "Copyright of somebody\n" + "\n".join(mark + line for line in textwrap.wrap(n, width)) + "\n\nint main")
             for f, n in notices.items() for width in (50, 70, 80) for mark in ("", " * ", "# ", "//")]
    tags = {"GPL-3.0": "GPL", "LGPL-2.1-or-later": "LGPL", "BSD-3-Clause": "BSD", "MPL-2.0": "MPL-2.0", "CC-BY-4.0": "CC-BY", "CC-BY-SA-4.0": "CC-BY-SA",
            "CC-BY-NC-4.0": "CC-BY-NC", "CC0-1.0": "Public domain", "Apache-2.0": "Apache-2.0", "MIT": "MIT"}
    cases += [(f, f"é\n// SPDX-License-Identifier: {tag}\nint main") for tag, f in tags.items()]
    found = [set() for _ in cases]
    for texts in slices(pa.array([text for _, text in cases])):
        for row, family, *_ in licences_in(texts, model):
            found[texts.first + row].add(family)
    assert [(f, text) for (f, text), got in zip(cases, found) if got != {f}] == []
