"""DataFrame -> DataFrame transformations: cleaning, reports, rankings and analyses."""
