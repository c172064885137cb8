"""Release notes pipeline: parse fetched pages into classified updates and build reports from them."""
