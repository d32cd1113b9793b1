"""Models trained on the messages: views, products, channel segments, posting forecasts and topics."""
