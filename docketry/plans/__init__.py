"""DataFrame transformations for listings, pages, decisions and cases."""
