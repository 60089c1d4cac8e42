"""DataFrame transformations for analysing the rental, crime and epidemic tables."""
