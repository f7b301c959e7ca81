"""Read-only analytics for prices, strategies, watchlists and the coin catalog."""
