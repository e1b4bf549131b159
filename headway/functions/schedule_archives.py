"""Open zipped schedules: one JSON record per row of each CSV member."""

from __future__ import annotations

import codecs
import csv
import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator

from headway.functions.realtime_messages import compact_json

# The members of the published schedule format, each a ".txt" file.
MEMBERS = ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "fare_attributes", "fare_rules", "fare_media",
           "fare_products", "fare_leg_rules", "fare_transfer_rules", "areas", "stop_areas", "shapes", "frequencies", "transfers", "pathways",
           "levels", "translations", "feed_info", "attributions")
CHUNK = 1 << 20


class Schedule:
    """A zipped schedule whose members can all be read; anything else raises ``ValueError``.

    ``digest`` is the md5 of the members' md5 digests in the archive's order, so it tells whether any content changed, however
    it was compressed. ``members`` has each one's own digest by name. ``unknown`` names the members outside the published format.
    """

    def __init__(self, body: bytes):
        known = {f"{member}.txt": member for member in MEMBERS}
        try:
            self.archive = zipfile.ZipFile(io.BytesIO(body))
            names = [info.filename for info in self.archive.infolist() if not info.is_dir()]
            digests = [self._digest(name, name in known) for name in names]
        except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError) as error:
            raise ValueError(f"unreadable zip: {error}") from error
        self.digest = hashlib.md5(b"".join(digests)).hexdigest()
        self.members: dict[str, str] = {}
        for name, digest in zip(names, digests, strict=True):  # a name that occurs again adds its digest
            self.members[name] = self.members.get(name, "") + digest.hex()
        self.unknown = [name for name in names if name not in known]
        self.tables = {name: f"gtfs_schedule__{known[name]}_txt" for name in names if name in known}

    def _digest(self, name: str, text: bool) -> bytes:
        """The member's md5, read to its end; a known member must be UTF-8."""
        digest, decoder = hashlib.md5(), codecs.getincrementaldecoder("utf-8")()
        with self.archive.open(name) as member:
            while part := member.read(CHUNK):
                digest.update(part)
                if text:
                    decoder.decode(part)
        if text:
            decoder.decode(b"", final=True)
        return digest.digest()

    def records(self) -> Iterator[tuple[str, int, str]]:
        """Table, line number from 0 and compact JSON record of each row. Empty lines don't count; missing cells are empty."""
        csv.field_size_limit(1 << 30)
        for name, table in self.tables.items():
            with io.TextIOWrapper(self.archive.open(name), "utf-8-sig", newline="") as lines:
                rows = (row for row in csv.reader(lines) if row)
                header = next(rows, [])
                for number, row in enumerate(rows):
                    yield table, number, compact_json(dict(zip(header, row + [""] * (len(header) - len(row)))))
