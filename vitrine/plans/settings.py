"""Site and request settings shared by the jobs; all are parameters of the
functions that use them, and these are their defaults."""

# substring that marks a search result as pointing at the profile site
PROFILE_HOST_NEEDLE = "picshelf.example"
# profile page prefix; the username follows it directly
PROFILE_URL_PREFIX = "https://www.picshelf.example/"
# text put before each keyword in a search request
SEARCH_QUERY_PREFIX = "picshelf "
# paging and locale of search requests
SEARCH_PAGES = 1
SEARCH_RESULTS_PER_PAGE = 100
SEARCH_COUNTRY = "th"
SEARCH_LANGUAGE = "th"
# result type asked of the profile-detail fetcher
DETAIL_RESULTS_TYPE = "details"
# allowed review states of an operational profile
PROFILE_STATUSES = ["active", "pending_review", "flagged_for_removal", "removed"]
