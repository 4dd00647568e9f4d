"""Where streams and tables come from: JSON Lines files, text lines, rate
sources, Kafka topics, and recorded tables of each."""
