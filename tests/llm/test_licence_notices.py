"""Licences from the wording that their notices really have."""

import pytest

pytest.importorskip("folio.llm")
from folio.llm.licences import apply_rules, known_sentences, sentence_ids

APACHE = """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
"""
GPL_2 = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */"""
GPL_3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""

BSD = """Copyright (c) 2020, Example Labs, Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
LGPL = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""
APACHE_HEAD = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
GPL_HEAD = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.
"""


@pytest.mark.parametrize("text, licences", [
    (BSD, ["BSD-2-Clause"]), *[(BSD + NAMES.format(name), ["BSD-3-Clause"]) for name in ("the copyright holder", "Example Labs, Inc.", "the University of Exampletown")],
    (LGPL, ["LGPL-2.1-or-later"]), (LGPL.replace("2.1", "3"), ["LGPL-3.0-or-later"]), (APACHE_HEAD, ["Apache-2.0"]), (APACHE_HEAD + APACHE, ["Apache-2.0"]),
    (GPL_HEAD, ["GPL-3.0"]), (GPL_HEAD + GPL_3, ["GPL-3.0"]), ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", ["MPL-2.0"]),
    (APACHE, ["Apache-2.0"]), (GPL_2, ["GPL-2.0-or-later"]), (GPL_3, ["GPL-3.0-or-later"]), (MPL, ["MPL-2.0"]),
    (GPL_2.replace("version 2", "version 3"), ["GPL-3.0-or-later"]),
    ("// SPDX-License-Identifier: MIT\n#include <stdio.h>\n", ["MIT"]),
    ("/* SPDX-License-Identifier: GPL-2.0+ */", ["GPL-2.0-or-later"]),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nimport os", ["Apache-2.0", "MIT"]),
    ("Name: folio\nLicense: MIT\nVersion: 3", ["MIT"]), ("License: the MIT License. More words.", ["MIT"]),
    ("Our license: Licensed under the MIT License.", ["MIT"]),
    ("License: ask us", []), ("This program is free software; enjoy.", []), ("See the license. MIT is a university.", []),
])
def test_real_notices(text, licences):
    found, left = apply_rules(sentence_ids(text, known_sentences()))
    assert found == licences
    assert not left or not licences
