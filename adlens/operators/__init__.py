"""DataFrame-to-DataFrame operators over the ad log and its lookups."""
