"""DataFrame -> DataFrame operators over movies, ratings and raters."""
