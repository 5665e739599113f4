{price_minutely}
