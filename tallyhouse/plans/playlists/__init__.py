"""Build playlists by matching a video service's liked videos to tracks in a music catalog."""
