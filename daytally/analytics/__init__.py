"""Read-only analyses of habits and chats."""
