"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and one variant of its notice. Braces mark key phrases, which must match word for word."""

    label: str
    wording: str


# Phrases that identify a license regardless of context.
BASE_TEMPLATES = (
    Template("mit", "{under the MIT license}"),
    Template("apache-2", "{Apache License, Version 2}"),
    Template("cc-by-nc", "{CC BY-NC}"),
)

_GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
    "gfdl-1.3": ("GNU Free Documentation License", "1.3"),
}
_GNU_WORDINGS = (
    "{{{name}, version {version}}}",
    "under the terms of the {{{name}}} as published by the Free Software Foundation, either {{version {version}}}",
)

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} "
        "is hereby granted",
    ),
    Template("apache-2", "{apache.org/licenses/LICENSE-2.0}"),
    Template("mpl-2", "{Mozilla Public License}, version {2.0}"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0} Universal"),
    Template("all-rights-reserved", "{All rights reserved}"),
    *(
        Template(label, wording.format(name=name, version=version))
        for label, (name, version) in _GNU_LICENSES.items()
        for wording in _GNU_WORDINGS
    ),
    *(
        Template(f"cc-{code}", f"{{{name} {version}}}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
    *(
        Template(label, f"{{SPDX-License-Identifier: {name}}}")
        for label, name in _SPDX_IDENTIFIERS.items()
    ),
)
