"""Licence names and notices matched by the licence scanner."""

from __future__ import annotations

from typing import NamedTuple

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class Notice(NamedTuple):
    """A licence label and its notice text. Key phrases in double braces must match verbatim."""

    label: str
    wording: str


# Unversioned names of four licence families.
FAMILY_NAMES = (
    Notice("gpl", "{{GNU General Public License}}"),
    Notice("apache", "{{Apache License}}"),
    Notice("cc-by", "{{CC BY}}"),
    Notice("mit", "{{MIT License}}"),
)

# The family names plus other names, standard notices and opening grant clauses of common licences.
NOTICES = (
    *FAMILY_NAMES,
    Notice("agpl", "{{GNU Affero General Public License}}"),
    Notice("all-rights-reserved", "{{All rights reserved}}"),
    Notice("apache-2.0", "Licensed under the {{Apache License}}, Version {{2.0}}"),
    Notice("apache-2.0", "{{SPDX-License-Identifier: Apache-2.0}}"),
    Notice(
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, "
        "{{are permitted}} provided that the following conditions are met",
    ),
    Notice("cc-by", "{{Creative Commons Attribution}}"),
    Notice("cc-by-nc", "{{CC BY-NC}}"),
    Notice("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    Notice("cc-by-nd", "{{CC BY-ND}}"),
    Notice("cc-by-nd", "{{Creative Commons Attribution-NoDerivatives}}"),
    Notice("cc-by-sa", "{{CC BY-SA}}"),
    Notice("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    Notice("cc0", "{{CC0 1.0}} Universal"),
    Notice("epl", "{{Eclipse Public License}}"),
    Notice("gfdl", "{{GNU Free Documentation License}}"),
    *(
        Notice(f"gpl-{version}.0", wording.replace("#", version))
        for version in "23"
        for wording in (
            "licensed under the {{GNU General Public License}}, {{version #}}",
            "you can redistribute it and/or modify it under the terms of the "
            "{{GNU General Public License}} as published by the Free Software Foundation, "
            "either {{version #}} of the License",
        )
    ),
    Notice(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee}} is hereby granted",
    ),
    Notice("lgpl", "{{GNU Lesser General Public License}}"),
    Notice(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{{without restriction}}",
    ),
    Notice("mit", "{{SPDX-License-Identifier: MIT}}"),
    Notice("mpl", "{{Mozilla Public License}}"),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}, "
        "v. {{2.0}}",
    ),
    Notice(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
)
