"""DataFrame -> DataFrame operators over candle messages, polls and trades."""
