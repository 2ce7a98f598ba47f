"""Growing conditions of the fields: stress, rain, water, growth stages and drought zones."""
