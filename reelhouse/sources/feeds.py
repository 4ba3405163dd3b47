"""The web API's paginated feeds: endpoints, item schemas and pagination rules."""

from dataclasses import dataclass
from enum import Enum, auto

from reelhouse.sources.schemas import Columns

CHART_PAGES = 54


class Pagination(Enum):
    """The strategy for determining a feed's last page."""

    FIRST_PAGE_TOTAL = auto()
    """Stop at the `total_pages` reported by the first page."""
    OWN_TOTAL = auto()
    """Stop at the first page whose number reaches its own `total_pages`."""
    OWN_TOTAL_OR_EMPTY = auto()
    """Stop at the first page whose number reaches its own `total_pages` or that has no results."""
    CHART = auto()
    """Stop at page `CHART_PAGES`, regardless of the reported totals. Pages may be missing."""


class OwnerType(Enum):
    """The type of entity that a feed's `owner_id` identifies."""

    ACCOUNT = auto()
    REGION = auto()
    CATALOG_SEGMENT = auto()


@dataclass(frozen=True)
class Feed:
    """A paginated feed. %s in `path` is the account id. `pause` is the delay between pages in seconds."""

    name: str
    path: str
    item: Columns
    owner: OwnerType = OwnerType.ACCOUNT
    paging: Pagination = Pagination.FIRST_PAGE_TOTAL
    pause: float = 0.0


ID_ITEM = {"id": "bigint"}
MOVIE_ITEM = {"id": "bigint", "original_title": "string", "title": "string"}
SHOW_ITEM = {"id": "bigint", "original_name": "string", "name": "string"}
RATING_FIELD = {"rating": "double"}
EPISODE_ITEM = {
    "id": "bigint",
    "show_id": "bigint",
    "name": "string",
    "overview": "string",
    "runtime": "bigint",
    "episode_number": "bigint",
    "episode_type": "string",
    "season_number": "bigint",
    "vote_average": "double",
    "vote_count": "bigint",
    "rating": "double",
    "still_path": "string",
    "air_date": "string",
}
# The chart returns numeric fields as JSON numbers or strings, so both are read as strings first.
CHART_ITEM = {"id": "string", "title": "string", "popularity": "string"}
CHANGE_ITEM = {"id": "bigint", "adult": "boolean"}

FAVORITE_MOVIES = Feed("favorite_movies", "/3/account/%s/favorite/movies", MOVIE_ITEM)
RATED_MOVIES = Feed(
    "rated_movies", "/3/account/%s/rated/movies", MOVIE_ITEM | RATING_FIELD
)
WATCHLIST_MOVIES = Feed(
    "watchlist_movies", "/3/account/%s/watchlist/movies", MOVIE_ITEM
)
FAVORITE_TV = Feed("favorite_tv", "/3/account/%s/favorite/tv", SHOW_ITEM)
RATED_TV = Feed("rated_tv", "/3/account/%s/rated/tv", SHOW_ITEM | RATING_FIELD)
WATCHLIST_TV = Feed("watchlist_tv", "/3/account/%s/watchlist/tv", SHOW_ITEM)
RATED_EPISODES = Feed("rated_episodes", "/3/account/%s/rated/tv/episodes", EPISODE_ITEM)
NOW_PLAYING = Feed("now_playing", "/3/movie/now_playing", MOVIE_ITEM, OwnerType.REGION)
UPCOMING = Feed(
    "upcoming",
    "/3/movie/upcoming",
    MOVIE_ITEM,
    OwnerType.REGION,
    Pagination.OWN_TOTAL_OR_EMPTY,
    pause=1.0,
)
POPULAR = Feed(
    "popular",
    "/3/movie/popular",
    CHART_ITEM,
    OwnerType.REGION,
    Pagination.CHART,
    pause=0.5,
)
CHANGES = Feed(
    "changes",
    "/3/movie/changes",
    CHANGE_ITEM,
    OwnerType.CATALOG_SEGMENT,
    Pagination.OWN_TOTAL,
    pause=0.1,
)

PERSONAL_LISTS = (
    FAVORITE_MOVIES,
    RATED_MOVIES,
    WATCHLIST_MOVIES,
    FAVORITE_TV,
    RATED_TV,
    WATCHLIST_TV,
    RATED_EPISODES,
)
LISTS = (*PERSONAL_LISTS, NOW_PLAYING, UPCOMING)
FEEDS = (*LISTS, POPULAR, CHANGES)
