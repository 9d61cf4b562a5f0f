"""Writers: messages, CSV history, the published GeoJSON document, file expiry."""
