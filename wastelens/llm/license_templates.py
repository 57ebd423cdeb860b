"""Text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license label and the text that identifies it. An ``exact`` template must match word for word."""

    label: str
    text: str
    exact: bool = False


# Names used to cite the most common licenses.
COMMON_NAMES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

# Other license names, and statements that restrict reuse.
OTHER_NAMES = (
    Template("agpl", "gnu affero general public license", exact=True),
    Template("lgpl", "gnu lesser general public license", exact=True),
    Template("gfdl", "gnu free documentation license", exact=True),
    Template("mpl", "mozilla public license", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
    Template("cc-by-nd", "cc by nd", exact=True),
    Template("cc-by-sa", "cc by sa", exact=True),
    Template("all-rights-reserved", "all rights reserved", exact=True),
)

# Standard license notices. These use fuzzy matching because copies are often slightly reworded.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
