"""Standard notice templates for widely used public licences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as"
    " published by the Free Software Foundation, either version {} of the License"
)
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Each entry is (SPDX identifier, notice text, key phrase that distinguishes it from related licences).
NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved", ""),
    ("MIT", "under the MIT License", ""),
    ("MIT", "under the terms of the MIT License", "the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        "",
    ),
    (
        "Apache-2.0",
        "under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
    ),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0", "LICENSE-2.0"),
    (
        "LicenseRef-BSD-Style",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
        "",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
        "",
    ),
    ("CC0-1.0", "CC0 1.0 Universal", ""),
    *(
        notice
        for spdx_id, name, version in _GNU_LICENSES
        for notice in (
            (
                spdx_id,
                f"under the {name}, version {version}",
                f"{name}, version {version}",
            ),
            (
                spdx_id,
                _GNU_NOTICE.format(name, version),
                f"{name} as published by the Free Software Foundation, either version {version}",
            ),
        )
    ),
    *(
        (f"CC-{short_name}-4.0", name, name)
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES
        for name in (f"CC {short_name} 4.0", f"Creative Commons {full_name} 4.0")
    ),
)


def build_notice_templates(spark: SparkSession) -> DataFrame:
    """Return ``NOTICES`` as a DataFrame with ``license``, ``text`` and ``key_phrase`` columns."""
    rows = array(*(struct(*map(lit, notice)) for notice in NOTICES))
    templates = spark.range(0, 1, numPartitions=1).select(inline(rows))
    return templates.toDF("license", "text", "key_phrase")
