"""DataFrame transformations that turn raw pitches into reports."""
