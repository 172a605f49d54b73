"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A ``text`` that identifies the license ``label``. ``exact`` disables fuzzy matching."""

    label: str
    text: str
    exact: bool = False


# Names of the three most common software licenses.
BASE_PHRASES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
)

# Names and abbreviations of other licenses.
OTHER_PHRASES = (
    Template("agpl", "Affero General Public License", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("bsd", "BSD 2-Clause", exact=True),
    Template("bsd", "BSD 3-Clause", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by", "Creative Commons Attribution 4.0", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc-by-nd", "CC BY-ND 4.0", exact=True),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)

# Opening sentences of standard license notices, fuzzy-matched to detect modified copies too.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)
