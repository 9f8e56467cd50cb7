"""Declared schemas of the landed API responses and of the eight warehouse tables.

Landed responses are read with these schemas instead of inference, so that an
extra field in a response is ignored and a renamed field shows up as a null
column rather than a silently different type.  ``TableSpec`` names each
warehouse table's columns, natural key and the ordering that decides which
incoming row of a key wins an upsert.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


ALBUM_ARTIST = T.StructType([_f("id", S), _f("name", S)])

TRACK = T.StructType(
    [
        _f("id", S),
        _f("name", S),
        _f("popularity", I),
        _f("external_urls", T.StructType([_f("web", S)])),
        _f(
            "album",
            T.StructType([_f("id", S), _f("name", S), _f("artists", T.ArrayType(ALBUM_ARTIST))]),
        ),
    ]
)

ITEM = T.StructType([_f("added_at", S), _f("track", TRACK)])

PLAYLIST_PAGE = T.StructType(
    [
        _f("id", S),
        _f("name", S),
        _f("description", S),
        _f("owner", T.StructType([_f("id", S)])),
        _f("followers", T.StructType([_f("total", I)])),
        _f("external_urls", T.StructType([_f("web", S)])),
        _f(
            "tracks",
            T.StructType(
                [
                    _f("total", I),
                    _f("limit", I),
                    _f("offset", I),
                    _f("next", S),
                    _f("items", T.ArrayType(ITEM)),
                ]
            ),
        ),
        _f("ds", T.DateType()),
        _f("ts", T.TimestampType()),
    ]
)

ARTIST = T.StructType(
    [
        _f("id", S),
        _f("name", S),
        _f("genres", T.ArrayType(S)),
        _f("popularity", I),
        _f("followers", T.StructType([_f("total", I)])),
        _f("external_urls", T.StructType([_f("web", S)])),
    ]
)

ARTIST_BATCH = T.StructType(
    [
        _f("playlist_id", S),
        _f("ds", T.DateType()),
        _f("batch_no", I),
        _f("ts", T.TimestampType()),
        _f("artists", T.ArrayType(ARTIST)),
    ]
)



def with_artist_ids_only(landed: T.StructType) -> T.StructType:
    """``landed`` (pages or artist responses) without what its items and artists hold besides artist ids."""
    ids = T.ArrayType(T.StructType([_f("id", S)]))
    items = T.ArrayType(T.StructType([_f("track", T.StructType([_f("album", T.StructType([_f("artists", ids)]))]))]))

    def narrowed(f: T.StructField) -> T.StructField:
        if f.name == "tracks":
            return _f("tracks", T.StructType([_f("items", items) if t.name == "items" else t for t in f.dataType]))
        return _f("artists", ids) if f.name == "artists" else f

    return T.StructType([narrowed(f) for f in landed])


GENRE_SEED = T.StructType(
    [_f("playlist_id", S), _f("track_genre", S), _f("genre_category", S)]
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its columns in load order, its key and how incoming rows are ranked.

    ``order_by`` lists the flattened-row columns that pick the winning incoming row
    of a key (greatest wins).  ``partition_by`` is set for the daily facts, which
    are stored by ``date`` so that a load rewrites only the days it touches.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    partition_by: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]


NTZ = T.TimestampNTZType()

DIM_PLAYLISTS = TableSpec(
    "dim_playlists",
    T.StructType(
        [
            _f("playlist_id", S, False),
            _f("playlist_name", S),
            _f("playlist_description", S),
            _f("playlist_owner_id", S),
            _f("playlist_total_tracks", I),
            _f("playlist_total_followers", I),
            _f("playlist_external_url", S),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("playlist_id",),
    order_by=("ds", "last_updated_at", "playlist_id"),
)

DIM_TRACKS = TableSpec(
    "dim_tracks",
    T.StructType(
        [
            _f("track_id", S, False),
            _f("track_name", S),
            _f("track_album_id", S),
            _f("track_album_name", S),
            _f("track_artist_id", S),
            _f("track_artist_name", S),
            _f("track_additional_artists", S),
            _f("playlist_id", S),
            _f("playlist_name", S),
            _f("track_added_to_playlist_at", T.TimestampType()),
            _f("track_popularity", I),
            _f("track_external_url", S),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("track_id",),
    order_by=("ds", "last_updated_at", "playlist_id", "position"),
)

DIM_TRACK_ARTISTS = TableSpec(
    "dim_track_artists",
    T.StructType(
        [
            _f("track_id", S, False),
            _f("track_name", S),
            _f("track_artist_id", S, False),
            _f("track_artist_name", S),
            _f("track_artist_order", I),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("track_id", "track_artist_id"),
    order_by=("ds", "last_updated_at", "playlist_id", "position", "track_artist_order"),
)

DIM_ARTISTS = TableSpec(
    "dim_artists",
    T.StructType(
        [
            _f("artist_id", S, False),
            _f("artist_name", S),
            _f("artist_genres", S),
            _f("artist_popularity", I),
            _f("artist_total_followers", I),
            _f("artist_external_url", S),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("artist_id",),
    order_by=("ds", "last_updated_at", "playlist_id", "position"),
)

DIM_ARTIST_GENRES = TableSpec(
    "dim_artist_genres",
    T.StructType(
        [
            _f("artist_id", S, False),
            _f("artist_name", S),
            _f("artist_genre", S, False),
            _f("artist_genre_order", I),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("artist_id", "artist_genre"),
    order_by=("ds", "last_updated_at", "playlist_id", "position", "artist_genre_order"),
)

FACT_PLAYLIST_SIZE = TableSpec(
    "fact_playlist_popularity_and_size",
    T.StructType(
        [
            _f("playlist_id", S, False),
            _f("date", T.DateType(), False),
            _f("playlist_total_tracks", I),
            _f("playlist_total_followers", I),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("playlist_id", "date"),
    order_by=("date", "last_updated_at", "playlist_id"),
    partition_by=("date",),
)

FACT_TRACK_POPULARITY = TableSpec(
    "fact_track_popularity",
    T.StructType(
        [
            _f("track_id", S, False),
            _f("date", T.DateType(), False),
            _f("track_popularity", I),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("track_id", "date"),
    order_by=("ds", "last_updated_at", "playlist_id", "position"),
    partition_by=("date",),
)

FACT_ARTIST_POPULARITY = TableSpec(
    "fact_artist_popularity",
    T.StructType(
        [
            _f("artist_id", S, False),
            _f("date", T.DateType(), False),
            _f("artist_popularity", I),
            _f("artist_total_followers", I),
            _f("last_updated_at", NTZ),
        ]
    ),
    keys=("artist_id", "date"),
    order_by=("ds", "last_updated_at", "playlist_id", "position"),
    partition_by=("date",),
)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_PLAYLISTS,
    FACT_PLAYLIST_SIZE,
    DIM_TRACKS,
    DIM_TRACK_ARTISTS,
    FACT_TRACK_POPULARITY,
    DIM_ARTISTS,
    DIM_ARTIST_GENRES,
    FACT_ARTIST_POPULARITY,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE_TABLES}

DIMENSIONS: tuple[TableSpec, ...] = (
    DIM_PLAYLISTS,
    DIM_TRACKS,
    DIM_TRACK_ARTISTS,
    DIM_ARTISTS,
    DIM_ARTIST_GENRES,
)


# Stitched playlist document and merged artist document, as landed in JSON snapshots.
PLAYLIST_DOCUMENT = T.StructType(
    [
        _f("id", S),
        _f("ds", T.DateType()),
        _f("name", S),
        _f("description", S),
        _f("owner_id", S),
        _f("followers_total", I),
        _f("total", I),
        _f("limit", I),
        _f("total_number_of_requests", I),
        _f("n_items", I),
        _f("items", T.ArrayType(ITEM)),
        _f("last_landed_at", T.TimestampType()),
    ]
)

ARTIST_DOCUMENT = T.StructType(
    [
        _f("playlist_id", S),
        _f("ds", T.DateType()),
        _f("n_artists", I),
        _f("total_number_of_requests", I),
        _f("artists", T.ArrayType(ARTIST)),
        _f("last_landed_at", T.TimestampType()),
    ]
)
