"""Licence notices beside those of neighbouring families, and negated ones.  The notices are made up for the tests."""

import pyarrow as pa
import pytest

from partmend.llm.license_scan import fit_licences, licences_in
from partmend.llm.textarrays import slices

NOTICES = {
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "// SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published",
    ],
    "CC-BY-ND": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "CC-BY-NC-SA": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text. Licensed under CC BY 4.0.",
    ],
    "MIT": [
        "This project is licensed under the terms of the MIT license.",
        "It is not licensed under the GPL. Licensed under the MIT License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice appear in all copies.",
        "Licensed under the ISC License.",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    ],
    "": [
        "This project is not licensed under the terms of the MIT license.",
        "This work is no longer licensed under the GNU General Public License, version 3.",
    ],
}


@pytest.fixture(scope="module")
def model():
    return fit_licences()


@pytest.mark.parametrize("family", NOTICES)
def test_notice_is_told_from_its_neighbours(model, family):
    for notice in NOTICES[family]:
        texts = next(slices(pa.array(["Some words before.\n\n" + notice + "\n\nMore words."])))
        assert {found[1] for found in licences_in(texts, model)} == ({family} if family else set()), notice
